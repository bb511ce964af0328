"""Parse raw JSON records into typed rows, recording a reason for each rejected record."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    is_valid_utf8,
    length,
    lit,
    replace,
    try_validate_utf8,
)

from playstar.functions import json_values
from playstar.functions.text import repair_utf8
from playstar.operators.constraints import (
    ACCEPTED,
    BLANK,
    ConstraintCheck,
    build_length_checks,
    with_validation_outcome,
)
from playstar.operators.sizing import repartition_if_small
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS
from playstar.storage.files import Folder

_KEY_STEP = r"\.(\w+)|\['([^']+)'\]"
_PATH = re.compile(rf"\$(?:{_KEY_STEP}|\[[0-9]+\])+")
_TOP_LEVEL_PATH = re.compile(rf"\$(?:{_KEY_STEP})")
_RESERVED_NAMES = (
    "line_id",
    "file_path",
    "modified_at",
    "content",
    "byte_count",
    "outcome",
    "reason",
    "column_name",
)


@dataclass(frozen=True)
class RecordFormat:
    """A mapping from JSON paths to typed columns.

    ``paths`` map to the columns of ``types`` by position and have the form ``$.a['b'][0]``; keys are case-sensitive.
    Records with invalid UTF-8 are rejected unless ``repair_with`` sets a replacement character for each invalid byte.
    """

    types: Mapping[str, str]
    paths: Sequence[str]
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    repair_with: str | None = None

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.types):
            raise ValueError(
                f"got {len(self.paths)} paths for {len(self.types)} columns"
            )
        for path in self.paths:
            if not _PATH.fullmatch(path):
                raise ValueError(f"{path!r} is not a path of keys and array indexes")
        for name, data_type in self.types.items():
            if data_type != "string" and data_type not in json_values.NUMBER_TYPES:
                raise ValueError(
                    f"column {name} has type {data_type}, but only text and numbers can be loaded"
                )
            if name.lower() in _RESERVED_NAMES or name.startswith("_"):
                raise ValueError(f"the column name {name} is taken by the load itself")

    @property
    def top_level_keys(self) -> dict[str, str]:
        """A mapping of column name to JSON key, for columns whose path is a single top-level key."""
        matches = {
            name: _TOP_LEVEL_PATH.fullmatch(path)
            for name, path in zip(self.types, self.paths)
        }
        return {name: match[1] or match[2] for name, match in matches.items() if match}

    def decode(self, content: Column) -> Column:
        """Decode ``content`` as UTF-8. Invalid input is repaired if ``repair_with`` is set, and is null otherwise."""
        if self.repair_with:
            return repair_utf8(content, self.repair_with)
        return try_validate_utf8(content.cast("string"))


def _camel_case(name: str) -> str:
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


EVENT_FORMAT = RecordFormat(
    STAGING_EVENTS.value_types,
    [f"$['{_camel_case(name)}']" for name in STAGING_EVENTS.value_types],
    STAGING_EVENTS.max_bytes,
)
SONG_FORMAT = RecordFormat(
    STAGING_SONGS.value_types,
    [f"$['{name}']" for name in STAGING_SONGS.value_types],
    repair_with="^",
)


def read_path_list(spark: SparkSession, location: str) -> tuple[str, ...]:
    """Read the paths from a JSONPaths file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    directory, file_name = posixpath.split(location)
    return tuple(
        json.loads(Folder(spark, directory or ".").read_text(file_name))["jsonpaths"]
    )


def parse_records(raw: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse the binary ``content`` of raw records, returning one row per record.

    The result has the other columns of ``raw``, the typed columns, ``byte_count`` and an ``outcome``:
    accepted, blank or rejected. A rejected record retains its ``content`` and reports the first applicable
    ``reason``, along with the failing ``column_name``, if any:

    - ``encoding``: the content is not valid UTF-8.
    - ``not_one_object``: the text is not exactly one JSON object.
    - ``bad_number``: a numeric column's value is not null, ``""`` or a quoted or unquoted number that fits its type.
    - ``too_wide``: a string exceeds its column's maximum length.
    """
    key_matches = {path: _TOP_LEVEL_PATH.match(path) for path in record_format.paths}
    keys = list(
        dict.fromkeys(match[1] or match[2] for match in key_matches.values() if match)
    )
    numeric_types = {
        name: data_type
        for name, data_type in record_format.types.items()
        if data_type != "string"
    }
    text, record = col("_text"), col("_record")

    def extract_field(path: str) -> Column:
        if not (match := key_matches[path]):
            return lit(None).cast("string")
        return json_values.extract_value(
            record[f"_{keys.index(match[1] or match[2])}"], path[match.end() :]
        )

    # Rename fields by position because keys that differ only in case are ambiguous to Spark.
    positional_ddl = ", ".join(
        f"_{position} string" for position in range(len(keys) + 1)
    )
    # Explode a single-element array so that predicate pushdown cannot duplicate the parse expression.
    parsed_col = explode(array(json_values.parse_keys(text, keys)))
    extracted_df = (
        repartition_if_small(raw)
        .withColumn("_text", record_format.decode(col("content")))
        .withColumn("_parsed", parsed_col)
        .withColumn(
            "_record",
            json_values.get_single_object(col("_parsed")).cast(
                f"struct<{positional_ddl}>"
            ),
        )
        .withColumns(
            {
                name: extract_field(path)
                for name, path in zip(record_format.types, record_format.paths)
            }
        )
    )
    typed_df = extracted_df.withColumns(
        {
            name: json_values.to_number(col(name), data_type)
            for name, data_type in numeric_types.items()
        }
        | {f"_{name}_text": col(name) for name in numeric_types}
        | {"_blank": json_values.is_blank(text)}
    )
    checks = [
        ConstraintCheck(BLANK, None, "_blank"),
        ConstraintCheck("encoding", None, "_text IS NULL"),
        ConstraintCheck("not_one_object", None, "_record IS NULL"),
        *[
            ConstraintCheck(
                "bad_number", name, f"`{name}` IS NULL AND `_{name}_text` != ''"
            )
            for name in numeric_types
        ],
        *build_length_checks(record_format.max_bytes),
    ]
    return with_validation_outcome(typed_df, checks).selectExpr(
        *[
            f"`{name}`"
            for name in [*raw.columns, *record_format.types]
            if name != "content"
        ],
        "bigint(length(content)) AS byte_count",
        f"IF(_blank, '{BLANK}', outcome) AS outcome",
        "reason",
        "column_name",
        f"IF(outcome = '{ACCEPTED}', NULL, content) AS content",
    )


def get_repaired_records(raw: DataFrame, replacement: str) -> DataFrame:
    """Return the records with invalid UTF-8, with a ``replaced_bytes`` count and the full ``repaired_text``."""
    text = col("content").cast("string")

    def count_non_replacement_bytes(column: Column) -> Column:
        return length(
            replace(F.decode(column.cast("binary"), "ISO-8859-1"), lit(replacement))
        )

    replaced_bytes = count_non_replacement_bytes(text) - count_non_replacement_bytes(
        col("repaired_text")
    )
    return (
        raw.filter(~is_valid_utf8(text))
        .withColumn("repaired_text", repair_utf8(col("content"), replacement))
        .select(
            "file_path",
            replaced_bytes.cast("bigint").alias("replaced_bytes"),
            "repaired_text",
        )
    )


def count_json_keys(raw: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Count records by top-level key and JSON type, flagging the keys declared in ``record_format``."""
    return (
        repartition_if_small(raw)
        .select(
            json_values.parse_entries(record_format.decode(col("content"))).alias(
                "parsed"
            )
        )
        .select(
            explode(json_values.get_single_object(col("parsed"))).alias(
                "json_key", "value"
            )
        )
        .groupBy("json_key", json_values.json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("record_count"))
        .withColumn(
            "is_declared", col("json_key").isin(*record_format.top_level_keys.values())
        )
    )
