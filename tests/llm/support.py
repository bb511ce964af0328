"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playstar.operators.frames import create_literal_df

SYLLABLES = ("ba", "ker", "mo", "lin", "tu", "sa", "ré", "gor", "pi", "ñe", "dal", "ve")


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_dummy_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a dummy column per space-separated name to test for collisions with operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
