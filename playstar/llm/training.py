"""Shared text classifier utilities: holdout split, bounded sampling, distributed training and scoring."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    crc32,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from playstar.llm.arrays import to_arrow_lists, from_arrow_lists
from playstar.llm.columns import sanitize_text
from playstar.operators.skew import with_group_aggregates
from playstar.storage.scratch import materialize

LocalTrainFn = Callable[[np.ndarray, pa.Table, int], None]

_SHARD_BYTES = 8 * 1024 * 1024
_PARAMETERS_PER_BLOCK = 16_384


def held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_examples`` untruncated texts, returning ``text``, ``label`` and a pseudorandom ``draw``.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are ignored. IDs are sampled by hash, evenly
    across labels if ``balanced``, so the sample does not depend on how the data is partitioned. Only the sampled IDs
    are broadcast and the corpus is not shuffled. Examples are deduplicated by text and label.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    priority = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
    if balanced:
        valid_labels = with_group_aggregates(
            valid_labels, ["label"], label_count=count("*")
        )
        priority *= col("label_count")
    sampled_labels = valid_labels.orderBy(priority, "doc_id", "label").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = examples.select(sanitize_text().alias("text"), "label").distinct()
    return materialize(deduplicated.withColumn("draw", xxhash64("text", "label")))


def train_in_shards(
    examples: DataFrame,
    row_bytes: Column,
    parameters: np.ndarray,
    train_fn: LocalTrainFn,
    epochs: int,
) -> np.ndarray:
    """Train by iterative parameter mixing (McDonald, Hall and Mann, 2010).

    Examples are partitioned by ``draw`` into shards of bounded total ``row_bytes``. In every epoch, each shard's
    task calls ``train_fn(parameters, examples, epoch)`` to update a local copy in place. Spark averages the
    copies block by block, so the driver collects a single model regardless of the number of shards.
    """
    total_bytes = examples.agg(F.sum(row_bytes + 16)).first()[0]
    if total_bytes is None:
        return parameters
    shards = examples.withColumn(
        "shard", pmod("draw", lit(total_bytes // _SHARD_BYTES + 1))
    ).groupBy("shard")
    schema = "block long, values array<float>"

    def train_shard(
        initial_params: np.ndarray, epoch: int, shard: pa.Table
    ) -> pa.Table:
        local_params = initial_params.copy()
        train_fn(local_params, shard.sort_by("draw"), epoch)
        blocks = np.split(
            local_params.ravel(),
            range(_PARAMETERS_PER_BLOCK, local_params.size, _PARAMETERS_PER_BLOCK),
        )
        return pa.table(
            {
                "block": np.arange(len(blocks)),
                "values": to_arrow_lists(blocks, np.float32),
            }
        )

    def average_block(replicas: pa.Table) -> pa.Table:
        mean = np.mean(from_arrow_lists(replicas["values"]), axis=0, dtype=np.float64)
        return pa.table(
            {
                "block": replicas["block"][:1],
                "values": to_arrow_lists([mean], np.float32),
            }
        )

    for epoch in range(epochs):
        train_step = partial(train_shard, parameters, epoch)
        replicas = shards.applyInArrow(lambda shard: train_step(shard), schema)
        blocks = (
            replicas.groupBy("block")
            .applyInArrow(average_block, schema)
            .toArrow()
            .sort_by("block")
        )
        parameters = np.concatenate(from_arrow_lists(blocks["values"])).reshape(
            parameters.shape
        )
    return parameters


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def apply_text_udf(
    function: Callable[[str], object], return_type: str, arrow_type: pa.DataType
) -> Column:
    """Apply ``function`` to each row's full ``text`` in Arrow batches, without a shuffle. Nulls are treated as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(apply, return_type)(sanitize_text())
