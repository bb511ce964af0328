"""Find benchmark passages in training documents using a positional inverted index. No Python runs on executors.

As in search engines, the index is partitioned by document: each task sorts its own documents' postings by
term. Building it requires no shuffle, and even the most frequent term is distributed as evenly as the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from playstar.llm.columns import (
    ascii_lower,
    digest,
    join_documents,
    let,
    with_document_results,
)
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize, stored_step

# Non-alphanumeric ASCII characters. Java regex matches a list of single characters much faster than ranges.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_BROADCAST_BYTES = 32 * 1024 * 1024


def tokenize_words(text: Column) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, preserving case. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def _term_key(word: Column) -> Column:
    """Hash a word to its index key. Collisions only add candidates, since every match is verified."""
    return xxhash64(lower(word))


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build one posting (``term``, ``doc_id``, ``position``) per word. Store the index to reuse across benchmarks."""
    return (
        docs.filter(col("doc_id").isNotNull())
        # Use posexplode_outer so Spark does not tokenize each text a second time to filter out empty arrays.
        .select(
            "doc_id",
            posexplode_outer(tokenize_words(col("text"))).alias("position", "word"),
        )
        .filter("position IS NOT NULL")
        .select(_term_key(col("word")).alias("term"), "doc_id", "position")
        .sortWithinPartitions("term")
    )


@dataclass(frozen=True)
class _BenchmarkLookup:
    """Benchmark lookup table that uses a broadcast join if its measured size is small, otherwise a salted join."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> _BenchmarkLookup:
        materialized = materialize(df)
        (size_bytes,) = materialized.selectExpr(
            "nvl(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()
        return cls(materialized, size_bytes <= _BROADCAST_BYTES)

    def join(self, df: DataFrame, key: str) -> DataFrame:
        if self.small:
            return df.join(broadcast(self.rows), key)
        return lookup_join(df, self.rows, [key], spread_by=["doc_id"])


def _build_word_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct sliding windows as ``item_id``, ``words`` and a hash ``key``."""

    def slice_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    return (
        benchmark.select(
            "item_id",
            explode(let(tokenize_words(ascii_lower(col("text"))), slice_windows)).alias(
                "words"
            ),
        )
        .filter("size(words) > 0")
        .distinct()
        .withColumn("key", digest(array_join("words", " ")))
    )


@stored_step
def _candidates(
    index: DataFrame, phrases: DataFrame, probe_terms: int, slop: int
) -> DataFrame:
    """Find each phrase's candidate starts by intersecting the offset-adjusted posting lists of its rarest terms."""
    terms = phrases.select(
        "phrase", posexplode("words").alias("offset", "word")
    ).withColumn("term", _term_key("word"))
    term_lookup = _BenchmarkLookup.of(terms.select("term").distinct())
    frequencies = materialize(term_lookup.join(index, "term").groupBy("term").count())
    probes = materialize(
        lookup_join(terms, frequencies, ["term"], "left", spread_by=["phrase"])
        .groupBy("phrase")
        .agg(
            expr(
                "sort_array(collect_list(struct(nvl(count, 0) AS count, offset, term))) AS rarest"
            )
        )
        .filter("rarest[0].count > 0")
        .selectExpr(
            "phrase",
            *[
                f"rarest[least({rank}, size(rarest) - 1)].{field} AS {field}_{rank}"
                for rank in range(probe_terms)
                for field in ("term", "offset")
            ],
        )
    )

    candidates = _BenchmarkLookup.of(probes.withColumnRenamed("term_0", "term")).join(
        index, "term"
    )
    candidates = candidates.withColumn("start", col("position") - col("offset_0")).drop(
        "term", "position"
    )
    for rank in range(1, probe_terms):
        postings = _BenchmarkLookup.of(
            probes.select(col(f"term_{rank}").alias("term")).distinct()
        ).join(index, "term")
        expected_position = col("start") + col(f"offset_{rank}")
        candidates = (
            candidates.withColumn(
                "position",
                explode(sequence(expected_position - slop, expected_position + slop)),
            )
            .withColumnRenamed(f"term_{rank}", "term")
            .join(postings, ["doc_id", "position", "term"], "left_semi")
            .drop("position", "term")
        )
    return candidates.select("doc_id", "phrase", "start").distinct()


@stored_step
def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    index: DataFrame | None = None,
    window_words: int = 13,
    slop: int = 0,
    probe_terms: int = 2,
) -> DataFrame:
    """Return all benchmark window matches as ``doc_id``, ``item_id``, word offset ``start``, ``n_words``, ``exact``.

    Text is split with :func:`tokenize_words`, and ASCII letters are lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. A positive ``slop`` also allows proximity
    matches, for which ``exact`` is false: the window is anchored on its rarest term, and every other word must
    be within ``slop`` words of its expected position. ``index`` is the stored output of
    :func:`build_inverted_index` for the documents, and is built if omitted.

    Candidates come from intersecting the posting lists of the ``probe_terms`` rarest terms. They are then
    verified against the document text, which avoids shuffling the long posting lists of common terms.
    """
    if window_words < 1 or probe_terms < 1 or slop < 0:
        raise ValueError(
            "window_words and probe_terms must be positive, and slop not negative"
        )
    index = materialize(build_inverted_index(docs)) if index is None else index
    windows = materialize(_build_word_windows(benchmark, window_words))
    distinct_windows = windows.select("key", "words").distinct()
    phrases = materialize(
        distinct_windows.withColumn("phrase", monotonically_increasing_id())
    )
    candidates = _candidates(index, phrases, probe_terms, slop)

    def extract_excerpts(words: Column) -> Column:
        def attach_excerpt(candidate: Column) -> Column:
            positions = sequence(
                candidate.start - slop, candidate.start + window_words + slop - 1
            )
            return candidate.withField(
                "seen", transform(positions, lambda pos: ascii_lower(get(words, pos)))
            )

        return transform("places", attach_excerpt)

    candidates_by_doc = candidates.groupBy("doc_id").agg(
        expr("collect_list(struct(phrase, start)) AS places")
    )
    candidate_docs = join_documents(docs.select("doc_id", "text"), candidates_by_doc)
    excerpts = candidate_docs.select(
        "doc_id", inline_outer(let(tokenize_words(col("text")), extract_excerpts))
    )
    within_slop_expr = (
        f"(word, i) -> array_position(slice(seen, i + 1, {2 * slop + 1}), word) > 0"
    )
    exact_match_expr = f"slice(seen, {slop + 1}, size(words)) <=> words"
    matches = (
        _BenchmarkLookup.of(phrases.select("phrase", "words"))
        .join(excerpts, "phrase")
        .filter(f"size(filter(words, {within_slop_expr})) = size(words)")
        .selectExpr(
            "doc_id",
            "phrase",
            "start",
            "size(words) AS n_words",
            f"{exact_match_expr} AS exact",
        )
        .distinct()
    )
    item_phrases = lookup_join(
        windows.select("key", "item_id"), phrases.select("key", "phrase"), ["key"]
    ).drop("key")
    return (
        _BenchmarkLookup.of(item_phrases)
        .join(matches, "phrase")
        .select("doc_id", "item_id", "start", "n_words", "exact")
    )


@stored_step
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    index: DataFrame | None = None,
    percent: int = 5,
    **search,
) -> DataFrame:
    """Measure each document's overlap with the benchmark. ``search`` is forwarded to :func:`find_passages`.

    Return one row per input row, with ``doc_id`` and:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by exact window matches.
    - ``item_ids``: the distinct items with an exact match, as sorted strings.
    - ``n_near_items``: the number of additional items with only proximity matches.
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``percent`` percent of ``n_words``.

    Null text in either table is treated as empty, as are documents with a null ``doc_id``. Items with a null
    ``item_id`` count toward ``n_hit`` but are omitted from ``item_ids``. Duplicate rows get the same result,
    and other columns are ignored.
    """
    index = materialize(build_inverted_index(docs)) if index is None else index
    word_counts = index.groupBy("doc_id").agg(
        (F.max("position") + 1).cast("long").alias("n_words")
    )
    matches = find_passages(docs, benchmark, index, **search)
    hit_counts = (
        matches.filter("exact")
        .selectExpr(
            "doc_id", "explode(sequence(start, start + n_words - 1)) AS position"
        )
        .groupBy("doc_id")
        .agg(count_distinct("position").alias("n_hit"))
    )
    matched_items = matches.groupBy("doc_id").agg(
        expr("sort_array(collect_set(IF(exact, string(item_id), NULL))) AS item_ids"),
        expr("size(collect_set(item_id)) AS n_matched"),
    )
    doc_stats = word_counts.join(hit_counts, "doc_id", "left").join(
        matched_items, "doc_id", "left"
    )
    return with_document_results(docs.select("doc_id"), doc_stats).selectExpr(
        "doc_id",
        "nvl(n_words, 0) AS n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
        "bigint(nvl(n_matched - array_size(item_ids), 0)) AS n_near_items",
        f"nvl(100 * n_hit >= {percent} * n_words, false) AS contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`contamination` flags as contaminated."""
    contaminated_ids = (
        contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return join_documents(docs, contaminated_ids, "left_anti")
