"""SparkSession setup for the CLI and session configuration helpers for jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only: results do not depend on the session config, time zone or ANSI mode.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, tasks are short and storage is local, so per-task and per-file overhead dominates the runtime.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "2m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("playstar").config(map=SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Overrides are session-wide, so they must only affect performance."""
    original_conf = {
        key: original
        for key, override in settings.items()
        if (original := spark.conf.get(key)) != override
    }
    for key in original_conf:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, original in original_conf.items():
            spark.conf.set(key, original)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently[T](
    spark: SparkSession, jobs: Sequence[Callable[[], T]], most: int | None = None
) -> Iterator[T]:
    """Run independent jobs concurrently so that small jobs can use cores left idle by large ones.

    ``most`` limits the number of concurrent jobs. Results are yielded in input order after all jobs finish.
    A failed job's exception is raised when iteration reaches its result.
    """
    if len(jobs) < 2:
        return (job() for job in jobs)
    with ThreadPoolExecutor(most or len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return (future.result() for future in futures)
