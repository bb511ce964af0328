"""Jobs that run each text operator on a data directory, all with the signature ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``. Each job returns a report covering every row of its input table.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the job provides a brute-force DuckDB reference
query. These queries are only run by the tests, to validate the job's output.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from playstar.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    quality,
    quotations,
    suffix_dedup,
    top_k,
    toxicity,
    url_filter,
)
from playstar.llm.training import held_out
from playstar.operators.frames import create_literal_df
from playstar.operators.skew import lookup_join

# Explicit URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget": 1.5, "max_repeats": 2}

_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _with_prediction(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


LISTED_URL_RULES_SQL = f"""
WITH rules (domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the explicit rules, falling back to rules mined from labelled URLs.

    A URL takes its label from the matching explicit rule. If no rule matches and its file name is the ID of a
    labelled document, it is labelled as blocked when that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    explicit_rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    doc_labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    url_doc_id = regexp_extract(
        url_filter.extract_path(col("url")), r"/(\d+)(/|\.\w+)?$", 1
    ).try_cast("long")
    labelled_urls = (
        lookup_join(
            pages.select("url", url_doc_id.alias("doc_id")).dropna(),
            doc_labels,
            ["doc_id"],
        )
        .distinct()
        .join(url_filter.listed_verdicts(pages, explicit_rules), "url", "full")
        .selectExpr("url", "coalesce(verdict = 'block', unwanted) AS blocked")
    )
    classified_pages = url_filter.classify_urls(
        pages, explicit_rules, url_filter.mine_rules(labelled_urls)
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [2, 3, 1][1 + row_number() OVER (ORDER BY source NULLS LAST) % 3] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))::DOUBLE
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix of 150% of the corpus, with at most two copies each."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    sampled_sizes = (
        mixing.replicate_rows(plan).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )
    return plan.join(sampled_sizes, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "source",
        "rate",
    )


REPEATED_BYTES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents),
repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, data, unnest(range(n_bytes - 199)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY md5_number(data[start + 1:start + 200])) > 1),
gaps AS (
    SELECT doc_id, is_end, start AS stop,
           coalesce(lag(start) OVER (PARTITION BY doc_id ORDER BY start) + 200, 0) AS since
    FROM (SELECT *, false AS is_end FROM repeated UNION ALL SELECT doc_id, n_bytes, true FROM texts))
SELECT doc_id, n_bytes, (n_bytes - sum(stop - since))::BIGINT AS n_removed, count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(hex(data[since + 1:stop]), '' ORDER BY stop))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id) WHERE stop > since OR since = 0 OR is_end GROUP BY doc_id, n_bytes
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every 200-byte substring that occurs more than once."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1:i + 5], ' ')
                                    FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reach r GROUP BY doc_id
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using 5-word shingles and a 0.8 threshold."""
    return jaccard_join.near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, training on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out()))
    predictions = model.predict(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose ID is a multiple of 100."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag probabilities of at least 0.3, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _with_prediction(model.score(docs), 0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and accept probabilities of at least 0.7, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(model.score(docs), 0.7)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a chat transcript in reply order, with quoted text removed."""
    return quotations.render_transcripts(
        quotations.link_replies(read_table(spark, data_dir, "conversations"))
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
items AS (SELECT item_id, words, least(len(words), 13) AS size FROM worded WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM (FROM items UNION ALL BY NAME FROM worded, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL)),
hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows b USING (phrase) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination(
        docs, benchmark, percent=5, window_words=13, slop=1
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near_items",
    )
