from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from playstar.llm.arrays import count_hashed_ngrams, rolling_hashes
from playstar.llm.training import held_out, sample_labelled_texts, train_in_shards
from tests.support import assert_rows_equal


def test_holdout_split_uses_crc32_of_doc_id(spark):
    split_df = spark.range(-20, 20).toDF("doc_id").select("doc_id", held_out())
    assert_rows_equal(
        split_df,
        [
            (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
            for doc_id in range(-20, 20)
        ],
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 50 = 0) AS label"
    )
    sample = sample_labelled_texts(docs, docs, 120, balanced=True).collect()
    label_counts = Counter(row.label for row in sample)
    assert label_counts.total() == 120 and min(label_counts.values()) > 40
    assert_rows_equal(
        sample_labelled_texts(
            docs.repartition(7), docs.repartition(3), 120, balanced=True
        ),
        sample,
    )


def test_shards_start_each_epoch_from_averaged_parameters(spark):
    def add_shard_sum(parameters, shard, epoch):
        parameters += sum(shard["draw"].to_pylist())

    examples_df = spark.range(4).toDF("draw")
    initial_params = np.arange(60_000, dtype=np.float32).reshape(3, -1)
    trained_params = train_in_shards(
        examples_df, lit(7 * 1024 * 1024), initial_params, add_shard_sum, epochs=2
    )
    assert np.array_equal(trained_params, initial_params + 2 * 1.5)


def test_counts_ngrams_across_block_boundaries():
    codes = np.random.default_rng(0).integers(0, 30, 300_000)
    expected = Counter(
        (
            np.concatenate([rolling_hashes(codes, n) for n in (1, 3)]) >> np.uint64(50)
        ).tolist()
    )
    assert (
        dict(zip(*map(np.ndarray.tolist, count_hashed_ngrams(codes, (1, 3), 14))))
        == expected
    )
