"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source weighting.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the next stage, with the same columns.
``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from playstar.llm.decontamination import drop_contaminated
from playstar.llm.jaccard_join import drop_near_duplicates
from playstar.llm.language_id import fit_language_model
from playstar.llm.mixing import assign_cyclic_weights, mix_sources
from playstar.llm.queries import MIX_OPTIONS, SOURCE_WEIGHTS, read_table
from playstar.llm.suffix_dedup import remove_duplicate_substrings
from playstar.llm.training import held_out
from playstar.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not pass the 0.5 language probability threshold."""
    return fit_language_model(docs.filter(~held_out())).keep_identified(
        docs, min_score=0.5
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become blank as a result."""
    metadata_struct = struct("*").dropFields("text").alias("row")
    deduplicated = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata_struct), length=200
    )
    is_unchanged = size("spans") == 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        updated_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            updated_length
        )
    filtered_docs = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_docs.select(
        [column.alias(name) for name, column in columns.items()]
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), percent=5, window_words=13
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Each copy of a document is a separate row."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix, materializing each stage as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
