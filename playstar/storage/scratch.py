"""Intermediate results, kept on shared storage so that they outlive any executor."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playstar.session import tuned
from playstar.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files go when their query ends, not at the next garbage collection, and Python gets rows in small batches.
_FRUGAL_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """A folder for sessions that run on this machine alone and name none."""
    return tempfile.mkdtemp(prefix="playstar-")


def _application_folder(spark: SparkSession) -> Folder:
    return Folder(
        spark, f"{_scratch_root(spark)}/playstar-{spark.sparkContext.applicationId}"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused location in the session's shared checkpoint folder, grouped by Spark application."""
    folder = _scope.get() or _application_folder(spark)
    return f"{folder.uri}/{folder.new_name(purpose)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that the block makes once it ends. Store or show its results inside it."""
    folder = _application_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove_own()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and cut their lineage.

    Unlike a checkpoint, a Parquet copy has a known size and can be read a column at a time, so later
    joins are planned from facts.
    """
    return _store(rows, scratch_folder(rows.sparkSession, "rows"))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of a DataFrame so that its result is materialized and all else it wrote is released.

    A job of many such steps needs the disk space of its largest step, not of all of them together.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = scratch_folder(spark, step.__name__.strip("_"))
        with scratch_scope(spark), tuned(spark, _FRUGAL_SETTINGS):
            return _store(step(rows, *args, **kwargs), folder)

    return run


def as_file_scan(rows: DataFrame) -> DataFrame:
    """The rows straight from files, materialized unless they already are.

    Reading them again is cheap, and a retried task sees the same rows in the same order.
    """
    return rows if _source_node_name(rows) == "LogicalRelation" else materialize(rows)


def is_lineage_truncated(rows: DataFrame) -> bool:
    """Whether the rows come straight from a micro-batch or a checkpoint, and so have no lineage left to cut."""
    return _source_node_name(rows) == "LogicalRDD"


def is_plain_scan(rows: DataFrame) -> bool:
    """Whether the rows are all that some files, a micro-batch or a literal hold, so reading them repeats no work."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def _source_node_name(rows: DataFrame) -> str:
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName()


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """:func:`materialize` the rows and evaluate aggregates over them in the same pass."""
    observation = Observation()
    stored = materialize(
        rows.observe(
            observation, *[value.alias(name) for name, value in measures.items()]
        )
    )
    return stored, observation.get
