"""Filter URLs using an allow/block list and association rules mined from labelled URLs. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
)

from playstar.llm.columns import ascii_lower
from playstar.operators.frames import create_literal_df, union_all
from playstar.operators.skew import lookup_join
from playstar.storage.scratch import materialize, stored_step

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULES_DDL = "tokens array<string>, support double, confidence double"


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct tokens prefixed by component, e.g. ``host:casino``. Numbers are normalised to ``0``."""

    def tokenize_component(name: str, group_index: int) -> Column:
        text = regexp_replace(lower(_part(url, group_index)), "[0-9]+", "0")
        words = array_remove(split(text, r"[^\p{L}0]+"), "")
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


@stored_step
def listed_verdicts(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct URL that matches the allow/block list.

    ``listed`` has ``host``, ``path`` and ``verdict``, and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host and then in favour of ``block``. Rules containing nulls are ignored.
    """
    rules = listed.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = (
        urls.select("url", extract_host(col("url")).alias("host"))
        .selectExpr(
            "url",
            f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)) AS domains",
        )
        .select("url", explode(array_distinct("domains")).alias("domain"))
    )
    return (
        lookup_join(domains, rules, ["domain"])
        .filter(extract_path(col("url")).startswith(col("prefix")))
        .groupBy("url")
        .agg(
            expr(
                "max(struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)) AS best"
            )
        )
        .select("url", "best.rule", "best.verdict")
    )


@stored_step
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 10,
) -> DataFrame:
    """Mine association rules that predict blocking, as ``tokens`` (rarest first), ``support`` and ``confidence``.

    ``labelled`` has ``url`` and a boolean ``blocked``. URLs are deduplicated and count as blocked if any of their
    rows is; rows containing nulls are ignored. A rule's blocked matches must make up at least ``min_support`` of all
    URLs and number at least ``min_urls``. A rule is pruned if a proper subset has equal or higher confidence.

    All tokens of all URLs are considered, and rules may be of any length. Of a URL's 2 ** n token combinations, only
    those that cannot form a rule are skipped.
    """
    spark = labelled.sparkSession
    examples = materialize(
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
        .withColumn("held", tokenize_url(col("url")))
    )
    num_urls = examples.count()
    min_count = max(min_support * num_urls, min_urls, 1)
    if num_urls < min_count:
        return create_literal_df(spark, [], _RULES_DDL)

    postings = examples.select("url", "blocked", explode("held").alias("token"))
    frequent_tokens = materialize(
        postings.groupBy("token")
        .agg(count("*").alias("urls"), count_if("blocked").alias("hits"))
        .filter(col("hits") >= min_count)
    )
    bases = materialize(
        lookup_join(postings, frequent_tokens, ["token"], spread_by=["url"])
        .groupBy("url", "blocked")
        .agg(expr("sort_array(collect_list(struct(urls, token))).token AS rest"))
        .groupBy("rest")
        .agg(
            count_if("blocked").alias("hits"), count_if(~col("blocked")).alias("misses")
        )
        .withColumn("prefix", array().cast("array<string>"))
    )
    levels: list[DataFrame] = []
    while not bases.isEmpty():
        patterns = _frequent_extensions(bases, min_count)
        levels.append(
            _without_idle_tokens(patterns, levels[-1]) if levels else patterns
        )
        candidates = levels[-1].filter(
            (col("ceiling") >= min_confidence) & (col("ceiling") > col("confidence"))
        )
        bases = _conditional_bases(bases, candidates.select("tokens"))
    if not levels:
        return create_literal_df(spark, [], _RULES_DDL)

    rules = materialize(
        union_all(levels)
        .filter(col("confidence") >= min_confidence)
        .select("tokens", (col("hits") / num_urls).alias("support"), "confidence")
    )
    redundant_rules = (
        _join_matching_rules(
            rules.selectExpr("tokens AS held", "confidence AS own"), rules
        )
        .filter("size(tokens) < size(held) AND confidence >= own")
        .selectExpr("held AS tokens")
    )
    return rules.join(redundant_rules.distinct(), "tokens", "left_anti")


def _extend_prefixes(bases: DataFrame) -> DataFrame:
    """Explode ``rest`` into one row per ``token``, with its index as ``place`` and the extended prefix as ``tokens``.

    ``bases`` holds FP-growth conditional pattern bases. Each row represents the URLs that share a ``prefix`` and the
    same ``rest`` of more frequent tokens, counting blocked URLs as ``hits`` and allowed URLs as ``misses``.
    """
    exploded = bases.select("*", posexplode("rest").alias("place", "token"))
    return exploded.withColumn("tokens", concat("prefix", array("token")))


@stored_step
def _frequent_extensions(bases: DataFrame, needed: float) -> DataFrame:
    """Return the one-token prefix extensions that match at least ``needed`` blocked URLs, with their counts.

    Any further extension matches whole rows of the base, so its confidence cannot exceed the highest confidence
    among those rows. This upper bound is returned as ``ceiling``.
    """
    confidence = expr("hits / (hits + misses)")
    return (
        _extend_prefixes(bases)
        .groupBy("tokens")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("misses").alias("misses"),
            F.max(confidence).alias("ceiling"),
        )
        .filter(col("hits") >= needed)
        .withColumn("confidence", confidence)
    )


@stored_step
def _without_idle_tokens(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Drop patterns that match as many allowed URLs as one of their subsets in ``shorter``.

    The extra token excludes only blocked URLs, so any rule containing the pattern is at least as confident without it.
    """
    subsets = counted.selectExpr(
        "tokens",
        "misses",
        "explode(transform(tokens, t -> array_remove(tokens, t))) AS part",
    )
    subset_misses = shorter.selectExpr("tokens AS part", "misses")
    redundant = lookup_join(
        subsets, subset_misses, ["part", "misses"], "left_semi", spread_by=["tokens"]
    )
    return counted.join(redundant.select("tokens"), "tokens", "left_anti")


@stored_step
def _conditional_bases(bases: DataFrame, promising: DataFrame) -> DataFrame:
    """Build conditional pattern bases for the ``promising`` extensions, summing the counts of duplicate rows."""
    return (
        lookup_join(
            _extend_prefixes(bases),
            promising,
            ["tokens"],
            "left_semi",
            spread_by=["rest"],
        )
        .groupBy("prefix", "rest", "hits", "misses")
        .agg(expr("sort_array(collect_list(struct(place, token))).token AS kept"))
        .selectExpr("prefix", "kept AS rest", "hits", "misses")
        .transform(_extend_prefixes)
        .selectExpr(
            "tokens AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "hits",
            "misses",
        )
        .filter("size(rest) > 0")
        .groupBy("prefix", "rest")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules whose tokens are a subset of ``held``, using each rule's rarest token as the join key."""
    rule_index = rules.withColumn("token", get("tokens", 0))
    return (
        lookup_join(df.withColumn("token", explode("held")), rule_index, ["token"])
        .filter("size(array_except(tokens, held)) = 0")
        .drop("token")
    )


@stored_step
def mined_matches(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """Return each distinct matching ``url`` with its highest-confidence ``mined_rule`` and that rule's ``confidence``.

    URLs are joined to rules through an inverted token index. A rule matches if the URL contains all of its tokens.
    """
    vocabulary = materialize(mined.select(explode("tokens").alias("token")).distinct())
    postings = (
        urls.select("url")
        .distinct()
        .select("url", explode(tokenize_url(col("url"))).alias("token"))
    )
    matched_postings = lookup_join(postings, vocabulary, ["token"], spread_by=["url"])
    return (
        _join_matching_rules(
            matched_postings.groupBy("url").agg(collect_list("token").alias("held")),
            mined,
        )
        .groupBy("url")
        .agg(
            expr(
                "max(struct(confidence, support, array_join(tokens, ' ') AS mined_rule)) AS best"
            )
        )
        .select("url", "best.mined_rule", "best.confidence")
    )


def classify_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Add a ``verdict`` per ``url``: from the allow/block list, else ``block`` if a mined rule matches, else ``allow``.

    Also adds or replaces the ``host``, ``path``, ``rule`` (from the list), ``mined_rule`` and ``confidence``
    columns. A null URL, or one without ``://``, has an empty host and path and is allowed.
    """
    matches = listed_verdicts(pages, listed).join(
        mined_matches(pages, mined), "url", "full"
    )
    added_columns = [name for name in matches.columns if name != "url"]
    return lookup_join(
        pages.drop(*added_columns), materialize(matches), ["url"], "left"
    ).withColumns(
        {
            "host": extract_host(col("url")),
            "path": extract_path(col("url")),
            "verdict": expr(
                "coalesce(verdict, IF(mined_rule IS NULL, 'allow', 'block'))"
            ),
        }
    )
