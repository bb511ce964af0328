"""UTF-8 repair and text normalization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    lower,
    regexp_replace,
    trim,
    when,
)

# Well-formed UTF-8 byte sequences per the Unicode standard, excluding overlong encodings and surrogates.
_VALID_UTF8_PATTERN = "|".join(
    [
        r"[\x00-\x7F]++",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)
_NEXT_INVALID_BYTE_PATTERN = rf"\G((?:{_VALID_UTF8_PATTERN})*+)[\x80-\xFF]"


def repair_utf8(content: Column, replacement: str) -> Column:
    """Decode bytes as UTF-8, substituting ``replacement`` for each invalid byte.

    Decoding as Latin-1 maps bytes to characters one to one, which lets a regex operate on the raw bytes.
    Valid UTF-8 skips this round trip.
    """
    if len(replacement) != 1 or not replacement.isascii():
        raise ValueError(
            f"the replacement must be one ASCII character, not {replacement!r}"
        )
    text = content.cast("string")
    escaped_replacement = re.sub(r"([\\$0-9])", r"\\\1", replacement)
    repaired = regexp_replace(
        decode(content, "ISO-8859-1"),
        _NEXT_INVALID_BYTE_PATTERN,
        f"$1{escaped_replacement}",
    )
    return when(is_valid_utf8(text), text).otherwise(
        encode(repaired, "ISO-8859-1").cast("string")
    )


def normalize_case(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return trim(lower(text))


def normalize_case_and_spaces(text: Column | str) -> Column:
    """Apply :func:`normalize_case` and collapse consecutive spaces into one."""
    return regexp_replace(normalize_case(text), " {2,}", " ")
