"""Streaming sources and the micro-batch runner shared by all jobs in this package.

Log records can arrive days late and must not be dropped, so no watermark could safely expire Spark's state.
Jobs keep their state in the warehouse instead: each micro-batch is merged into the stored rows it can affect
and committed together with its batch ID. A batch replayed after a restart is identified by that ID and skipped.
Batch IDs are only unique within a checkpoint, so a table rejects batches from a different checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playstar.sources.deliveries import LOG_FOLDER_OPTIONS, as_log_lines
from playstar.storage.files import Folder
from playstar.storage.scratch import scratch_folder, scratch_scope
from playstar.storage.table import Batch
from playstar.storage.warehouse import TableError, Warehouse

_WRITER = "stream"


def _batch_size_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving in ``location`` or its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **_batch_size_options(files_per_batch)
    )
    return reader.parquet(location)


def read_log_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from log files arriving in ``location`` or its subdirectories.

    Spark's file source ignores names starting with ``_`` or a dot; use those prefixes for files still being written.
    """
    return as_log_lines(
        spark.readStream.options(
            **LOG_FOLDER_OPTIONS, **_batch_size_options(files_per_batch)
        ).text(location)
    )


def start_merge_stream(
    warehouse: Warehouse,
    table_name: str,
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, Batch], object],
    interval: str | None,
    afterwards: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``merge_batch``, which must commit it to ``table_name`` as its final step.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes all
    available data and terminates. The checkpoint is stored in the warehouse alongside the tables.
    ``afterwards`` runs after every batch, including skipped ones, so it must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(table_name)
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(f"{_WRITER} {query_id}", batch_id)
        if any(
            writer.startswith(_WRITER) and writer != batch.writer
            for writer in table.version().batches
        ):
            raise TableError(
                table_name,
                "it was fed from another checkpoint; restore that, or drop the table and start anew",
            )
        if not table.has_committed(batch):
            with scratch_scope(warehouse.spark):
                merge_batch(batch_df, batch)
        if afterwards:
            afterwards()

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.location}/streams/{table_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay stored rows through a streaming job, for backfills or testing against historical data.

    Rows are split into ``deliveries`` consecutive ranges of the integer column ``arrival_col``. The query is
    started for each range and terminates once caught up, so later deliveries also resume from the checkpoint.
    """
    spark = df.sparkSession
    min_arrival, max_arrival = df.agg(
        coalesce(F.min(arrival_col), lit(0)), coalesce(F.max(arrival_col), lit(0))
    ).first()
    upper_bounds = [
        min_arrival + (max_arrival - min_arrival) * index // deliveries
        for index in range(1, deliveries)
    ]
    delivery_expr = sum(
        ((col(arrival_col) > bound).cast("int") for bound in upper_bounds), lit(0)
    )

    root = scratch_folder(spark, "replay")
    staging_dir = Folder(spark, f"{root}/waiting")
    landing_dir = Folder(spark, f"{root}/landing")
    df.withColumn("delivery", delivery_expr).write.parquet(
        staging_dir.uri, partitionBy="delivery", compression="zstd"
    )
    landing_dir.make()
    for index in range(deliveries):
        if staging_dir.has(f"delivery={index}"):
            landing_dir.take(f"{staging_dir.uri}/delivery={index}", str(index))
        start_query(
            read_parquet_stream(spark, landing_dir.uri, df.schema)
        ).awaitTermination()
