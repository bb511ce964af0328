from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from playstar.functions.epoch import calendar_parts, period_number, utc_date, week_start
from playstar.functions.text import normalize_case_and_spaces, repair_utf8
from playstar.operators.frames import create_literal_df
from tests.support import assert_rows_equal, at

EPOCH = datetime(1970, 1, 1)


def create_single_column_df(spark, values, data_type):
    return create_literal_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )


def test_calendar_parts_match_python_datetime(spark):
    rng = random.Random(0)
    edge_cases = [
        0,
        -1,
        -999,
        -1000,
        -1001,
        at("2018-12-31"),
        at("2021-01-01"),
        at("2020-02-29 23:59:59.999"),
    ]
    timestamps = edge_cases + [
        rng.randrange(at("0001-01-01"), at("9999-12-31")) for _ in range(500)
    ]

    def make_expected_row(ms):
        dt = EPOCH + timedelta(seconds=int(ms / 1000))
        return (
            ms,
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            dt.isoweekday() % 7,
        )

    assert_rows_equal(
        create_single_column_df(spark, timestamps, "bigint").withColumns(
            calendar_parts("value")
        ),
        map(make_expected_row, timestamps),
    )


def test_days_and_weeks_round_down(spark):
    df = create_single_column_df(
        spark, [-1, 0, at("2021-01-03 23:59:59.999"), at("2021-01-04"), None], "bigint"
    )
    assert [
        tuple(row)
        for row in df.select(utc_date("value"), week_start("value")).collect()
    ] == [
        (date(1969, 12, 31), date(1969, 12, 29)),
        (date(1970, 1, 1), date(1969, 12, 29)),
        (date(2021, 1, 3), date(2020, 12, 28)),
        (date(2021, 1, 4), date(2021, 1, 4)),
        (None, None),
    ]


def test_calendar_parts_are_correct_for_out_of_range_timestamps(spark):
    timestamps = [
        -(2**63),
        2**63 - 1,
        at("2021-01-04") * 1000,
        at("9999-12-31") + 400 * 86_400_000,
    ]

    def make_expected_row(ms):
        seconds = abs(ms) // 1000 * (1 if ms > 0 else -1)
        year, month, day = map(
            int, str(np.datetime64(seconds // 86_400, "D")).rsplit("-", 2)
        )
        week_day = (seconds // 86_400 + 4) % 7
        return (
            None,
            ms // 7,
            seconds // 3600 % 24,
            day,
            month,
            year if abs(year) < 2**15 else None,
            week_day,
        )

    parts = [part for name, part in calendar_parts("value").items() if name != "week"]
    df = create_single_column_df(spark, timestamps, "bigint").select(
        utc_date("value"), period_number("value", 7), *parts
    )
    assert_rows_equal(df, map(make_expected_row, timestamps))


@pytest.mark.parametrize("replacement", ["^", "$", "\\", "0"])
def test_repair_utf8_replaces_each_invalid_byte(spark, replacement):
    # Synthetic malformed UTF-8: truncated sequences, overlong encodings, surrogates and invalid bytes.
    fragments = [text.encode() for text in "a^\nö€🎵�"]
    fragments += [
        b"\xff",
        b"\x80",
        b"\xe2\x82",
        b"\xf0\x9f\x8e",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
    ]
    rng = random.Random(1)
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    contents.append("aö".encode() * 200_000 + b"\xff" + "€".encode() * 200_000)

    def decode_with_replacement(content):
        return re.sub(
            "[\udc80-\udcff]",
            lambda _: replacement,
            content.decode(errors="surrogateescape"),
        )

    repaired = (
        create_single_column_df(spark, contents, "binary")
        .select(repair_utf8(col("value"), replacement))
        .collect()
    )
    assert [text for (text,) in repaired] == [
        decode_with_replacement(content) for content in contents
    ]


def test_repair_utf8_rejects_non_ascii_replacement(spark):
    with pytest.raises(ValueError, match="ASCII"):
        repair_utf8(col("value"), "é")


def test_normalization_changes_only_case_and_ascii_spaces(spark):
    df = create_single_column_df(
        spark, ["  ÉTÉ   Noir ", "A\tB ", None], "string"
    ).select(normalize_case_and_spaces("value"))
    assert_rows_equal(df, [("été noir",), ("a\tb ",), (None,)])
