"""Convert threads with quoted replies into chat transcripts in reply order, without Python UDFs.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. No step requires a conversation to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from playstar.llm.columns import let
from playstar.llm.trees import depth_first_order
from playstar.operators.ids import with_global_rank
from playstar.operators.skew import lookup_join, with_group_aggregates
from playstar.storage.scratch import materialize, stored_step

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX = r"^[ \t>]*"
_ATTRIBUTION = r"\b(wrote|writes|said):\s*$"
_SENTENCE_END = r"[.!?]\s"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


@stored_step
def link_replies(messages: DataFrame, min_passage_chars: int = 10) -> DataFrame:
    """Link each message to its parent in the reply tree and strip its quoted text.

    A line's quote level is its number of leading ``>`` markers, outside code fences. Quoted lines and sentences are
    matched to the first earlier message in the conversation that contains them, ignoring case, punctuation and line
    wrapping. Passages with fewer than ``min_passage_chars`` alphanumeric characters can match by chance, so if one
    appears in several earlier messages, it is only matched together with the passages that follow it. The parent is
    the quoted message with the lowest quote level, with ties broken by most quoted text, then by recency. If no
    quote is matched, the parent is the previous message.

    The result has ``conv_id``, ``turn``, ``role`` and:

    - ``text``: the body without quoted lines (matched or not) and their "... wrote:" attribution lines.
    - ``quotes``: the ``level`` and ``turn`` of each quoted message, parent first.
    - ``position`` and ``depth``: the zero-based position and depth in a depth-first traversal of the reply tree.

    Null text is treated as empty, null ``conv_id`` values form one conversation, and null turns sort last. Ties on
    turn are broken by role and a hash of the text. Duplicate rows are dropped, and other columns are ignored.
    """
    numbered = _numbered(messages)
    # Wrap conv_id in a struct to make the join key null-safe.
    nodes = numbered.select("node", struct("conv_id").alias("thread"))
    threads = materialize(
        nodes.groupBy("thread").agg(
            F.min("node").alias("first"), count("*").alias("tree_size")
        )
    )
    quotes = _traced_quotes(numbered, min_passage_chars)
    tree = materialize(
        lookup_join(nodes, threads, ["thread"])
        .join(quotes, "node", "left")
        .selectExpr(
            "node",
            "coalesce(answered, IF(node > first, node - 1, NULL)) AS parent",
            "tree_size",
        )
    )
    return (
        numbered.join(depth_first_order(tree), "node")
        .join(quotes, "node", "left")
        .selectExpr(
            "conv_id",
            "turn",
            "role",
            "text",
            "nvl(quotes, array()) AS quotes",
            "position",
            "depth",
        )
    )


def render_transcripts(
    linked_df: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 128
) -> DataFrame:
    """Render the output of :func:`link_replies` by formatting each message's role and text with the template.

    Long conversations are split into rows of at most ``part_messages`` messages. Each row has ``conv_id``, a
    zero-based ``part``, the ``turns`` in reply order, ``n_quoting`` (the number of messages with a matched quote)
    and the rendered ``text``. A null role is rendered as ``unknown``.
    """
    rendered = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "rendered"
    )
    return (
        linked_df.groupBy(
            "conv_id", floor(col("position") / part_messages).alias("part")
        )
        .agg(
            sort_array(collect_list(struct("position", "turn", rendered))).alias(
                "messages"
            ),
            count_if(size("quotes") > 0).alias("n_quoting"),
        )
        .withColumn("text", array_join("messages.rendered", ""))
        .selectExpr("conv_id", "part", "messages.turn AS turns", "n_quoting", "text")
    )


def _parse_quote_levels(lines: Column) -> Column:
    """Parse each line into a struct of its quote ``level`` and the original ``line``."""

    def parse_lines(fences: Column) -> Column:
        def parse_line(line: Column, index: Column) -> Column:
            marker_count = length(
                translate(regexp_extract(line, _QUOTE_PREFIX, 0), " \t", "")
            )
            in_code_block = size(F.filter(fences, lambda fence: fence < index)) % 2 == 1
            level = when(line.contains(">") & ~in_code_block, marker_count).otherwise(0)
            return struct(level.alias("level"), line.alias("line"))

        return transform(lines, parse_line)

    return let(
        array_compact(
            transform(lines, lambda line, i: when(line.startswith("```"), i))
        ),
        parse_lines,
    )


def _split_body_and_quotes(lines: Column) -> Column:
    """Split parsed lines into the message body (``text``) and one block of text per quote level (``quoted``)."""

    def is_attribution(entry: Column, index: Column) -> Column:
        next_entry = get(lines, index + 1)
        after_next = get(lines, index + 2)
        level = when(trim(next_entry.line) == "", after_next.level).otherwise(
            next_entry.level
        )
        return coalesce(level > 0, lit(False)) & entry.line.rlike(_ATTRIBUTION)

    def build_quote_block(level: Column) -> Column:
        text = array_join(F.filter(lines, lambda x: x.level == level)["line"], "\n")
        return struct(level.alias("level"), text.alias("text"))

    levels = array_remove(array_distinct(lines["level"]), 0)
    body = array_join(
        F.filter(lines, lambda x, i: (x.level == 0) & ~is_attribution(x, i))["line"],
        "\n",
    )
    text = when(size(levels) > 0, btrim(body, lit("\r\n"))).otherwise(body)
    return struct(
        text.alias("text"), transform(levels, build_quote_block).alias("quoted")
    )


@stored_step
def _numbered(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse messages, then assign sequential ``node`` IDs ordered by conversation and turn."""
    deduped = messages.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    ).distinct()
    parts = let(let(split("text", "\n"), _parse_quote_levels), _split_body_and_quotes)
    parsed = deduped.select(
        "conv_id", "turn", "role", xxhash64("text").alias("tie"), inline(array(parts))
    )
    return with_global_rank(
        materialize(parsed), "node", "conv_id", asc_nulls_last("turn"), "role", "tie"
    )


def _pieces(separator: str, min_chars: int) -> Column:
    """Split ``text`` into normalised segments.

    Each short segment is also emitted concatenated with the following segments until it reaches ``min_chars``.
    """

    def add_extended_segments(segments: Column) -> Column:
        def append_if_short(acc: Column, segment: Column) -> Column:
            return when(length(acc) < min_chars, concat(acc, segment)).otherwise(acc)

        def extend_segment(segment: Column, index: Column) -> Column:
            next_segments = F.slice(segments, index + 2, min_chars)
            return when(
                length(segment) < min_chars,
                aggregate(next_segments, segment, append_if_short),
            )

        return concat(segments, array_compact(transform(segments, extend_segment)))

    segments = transform(
        split("text", separator),
        lambda x: lower(regexp_replace(x, _NOT_ALPHANUMERIC, "")),
    )
    return let(array_remove(segments, ""), add_extended_segments)


def _extract_passages(df: DataFrame, min_chars: int) -> DataFrame:
    """Explode ``text`` into lines, sentences and extended short segments, with length ``chars`` and hash ``passage``."""
    return (
        df.withColumn(
            "piece",
            explode(
                array_union(_pieces("\n", min_chars), _pieces(_SENTENCE_END, min_chars))
            ),
        )
        .withColumns(
            {
                "thread": struct("conv_id"),
                "passage": xxhash64("piece"),
                "chars": length("piece"),
            }
        )
        .drop("conv_id", "text", "piece")
    )


@stored_step
def _traced_quotes(numbered: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``quotes`` and parent node (``answered``) of each ``node`` that has a matched quote."""
    join_keys = ["thread", "passage"]
    body_passages = materialize(
        _extract_passages(numbered.select("conv_id", "node", "turn", "text"), min_chars)
    )
    ambiguous_passages = (
        with_group_aggregates(
            body_passages.filter(col("chars") < min_chars),
            join_keys,
            original=F.min("node"),
        )
        .filter("node > original")
        .groupBy(*join_keys)
        .agg(F.min("node").alias("ambiguous_after"))
    )
    first_occurrences = (
        body_passages.groupBy(*join_keys)
        .agg(F.min("node").alias("original"), min_by("turn", "node").alias("turn"))
        .join(ambiguous_passages, join_keys, "left")
    )
    quoted_passages = _extract_passages(
        numbered.select("conv_id", "node", inline("quoted")), min_chars
    )
    return (
        lookup_join(materialize(quoted_passages), first_occurrences, join_keys)
        .filter("original < node AND node <= nvl(ambiguous_after, node)")
        .groupBy("node", "level", "original", "turn")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            expr(
                "sort_array(collect_list(struct(-level, chars, original, level, turn)), false) AS ranked"
            )
        )
        .selectExpr(
            "node",
            "ranked[0].original AS answered",
            "transform(ranked, r -> struct(r.level, r.turn)) AS quotes",
        )
    )
