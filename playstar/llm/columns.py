"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a text or binary value, for use as a compact join key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def join_documents(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to narrow per-document results on ``doc_id``.

    The results grow with the corpus, so they are never broadcast and the query plan is the same at any scale.
    A shuffle hash join avoids sorting the document text.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def with_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results to documents on ``doc_id``. Result columns replace existing columns of the same name."""
    return join_documents(
        docs.drop(*[name for name in results.columns if name != "doc_id"]),
        results,
        "left",
    )
