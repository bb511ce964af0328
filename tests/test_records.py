"""Test parsing of raw JSON into typed rows. All malformed records here are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from pathlib import Path

import pytest

from playstar.sources.deliveries import read_catalog_folder, read_log_folder
from playstar.sources.records import (
    EVENT_FORMAT,
    SONG_FORMAT,
    RecordFormat,
    count_json_keys,
    parse_records,
    read_path_list,
)
from tests.support import assert_rows_equal, make_log_lines, get_executed_plan, settings

ACCEPTED_CASES = [
    (b"{}", "user_id", None),
    (b'{"userId": 39}', "user_id", 39),
    (b' {"userId": "-39"}\r', "user_id", -39),
    (b'{"userId": ""}', "user_id", None),
    (b'{"userId": null}', "user_id", None),
    (b'{"userid": 39, "other": {"userId": "x"}}', "user_id", None),
    (b'{"userId": 9223372036854775807}', "user_id", 2**63 - 1),
    (b'{"status": -32768}', "status", -32768),
    (b'{"length": "1.5E+2"}', "length", 150.0),
    (b'{"length": 7}', "length", 7.0),
    (b'{"\\u0073ong": "Bj\\u00f6rk \\ud83c\\udfb5"}', "song", "Björk 🎵"),
    (b'{"song": ""}', "song", ""),
    (b'{"song": " null "}', "song", " null "),
    (b'{"song": 1999}', "song", "1999"),
    (b'{"song": 3.10}', "song", "3.10"),
    (b'{"ts": 1, "other": "1.5 \\" ]", "song": 1e999 }', "song", "1e999"),
    (
        b'{"song": [12345678.9, -0, "1.50", "[1.50]"]}',
        "song",
        '[12345678.9,-0,"1.50","[1.50]"]',
    ),
    (b'{"[key": 1.5, "song": "{ 3.10 }"}', "song", "{ 3.10 }"),
    (b'{"song": true}', "song", "true"),
    (b'{"song": {"b": [1, "x"], "a": null}}', "song", '{"b":[1,"x"],"a":null}'),
    ('{"gender": "öa"}'.encode(), "gender", "öa"),
]
REJECTED_CASES = [
    (b'{"song": "a\xffb"}', "encoding", None),
    (b'{"song": "cut', "not_one_object", None),
    (b"{}{}", "not_one_object", None),
    (b"{},{}", "not_one_object", None),
    (b"{}]}", "not_one_object", None),
    (b"{},{}]}", "not_one_object", None),
    (b'{"ts":1},{"__end__":1}]} junk', "not_one_object", None),
    (b"{1.5: 2}", "not_one_object", None),
    (b'{"song": 01.5}', "not_one_object", None),
    (b'{"song": 1.5.5}', "not_one_object", None),
    (b"{} x", "not_one_object", None),
    (b"[{}]", "not_one_object", None),
    (b"null", "not_one_object", None),
    (b'""', "not_one_object", None),
    (b"{'song': 'a'}", "not_one_object", None),
    (b'{"song": "a",}', "not_one_object", None),
    (b'{"other": "a\tb"}', "not_one_object", None),
    (b'{"length": NaN}', "not_one_object", None),
    (b'{"ts": 007}', "not_one_object", None),
    (b"\x0c", "not_one_object", None),
    (b'{"status": 40000}', "bad_number", "status"),
    (b'{"ts": 1.0}', "bad_number", "ts"),
    (b'{"ts": 1e3}', "bad_number", "ts"),
    (b'{"ts": " 1"}', "bad_number", "ts"),
    (b'{"ts": "1\\n"}', "bad_number", "ts"),
    (b'{"ts": "+1"}', "bad_number", "ts"),
    (b'{"ts": [1]}', "bad_number", "ts"),
    (b'{"length": 1e999}', "bad_number", "length"),
    (b'{"length": "1e999"}', "bad_number", "length"),
    (b'{"length": "1d"}', "bad_number", "length"),
    (b'{"userId": "x", "gender": "wide", "length": true}', "bad_number", "length"),
    ('{"method": "POST", "gender": "öö"}'.encode(), "too_wide", "gender"),
]
BLANK_LINES = [b"", b" \t\r"]


@pytest.fixture(scope="module")
def parsed(spark):
    contents = [case[0] for case in ACCEPTED_CASES + REJECTED_CASES] + BLANK_LINES
    return {
        contents[row.line_id]: row
        for row in parse_records(
            make_log_lines(spark, contents), EVENT_FORMAT
        ).collect()
    }


@pytest.mark.parametrize(("content", "column", "value"), ACCEPTED_CASES)
def test_accepted_record(parsed, content, column, value):
    assert (parsed[content].outcome, parsed[content][column]) == ("accepted", value)


@pytest.mark.parametrize(("content", "reason", "column"), REJECTED_CASES)
def test_rejected_record_preserves_raw_bytes(parsed, content, reason, column):
    row = parsed[content]
    assert (row.outcome, row.reason, row.column_name) == ("rejected", reason, column)
    assert (row.content, row.byte_count) == (content, len(content))


@pytest.mark.parametrize("content", BLANK_LINES)
def test_blank_record(parsed, content):
    assert parsed[content].outcome == "blank"


def test_catalog_parsing_replaces_invalid_utf8_instead_of_rejecting(spark):
    raw_df = make_log_lines(
        spark,
        [b'{\n"title": "a\xe2\x82b \xef\xbf\xbd"\n}', b'{"Title": "x", "year": 0}'],
    )
    assert_rows_equal(
        parse_records(raw_df, SONG_FORMAT).select("title", "year"),
        [("a^^b �", None), (None, 0)],
    )


def test_nested_json_paths(spark):
    record_format = RecordFormat(
        {"number": "int", "text": "string"}, ["$['a']['b'][1]", "$.list[0]"]
    )
    cases = {
        b'{"a": {"b": [1, "2"]}, "list": [{"x": 1}]}': ("accepted", 2, '{"x":1}'),
        b'{"a": {"b": [1, null]}, "list": [null]}': ("accepted", None, None),
        b'{"a": {"b": [1]}, "list": ["null"]}': ("accepted", None, "null"),
        b'{"a": [{"b": [1, 2]}], "list": {"0": 1}}': ("accepted", None, None),
        b'{"a": "{\\"b\\": [1, 2]}", "list": "[1]"}': ("accepted", None, None),
        b'{"a": {"B": [1, 2]}, "list": [""]}': ("accepted", None, ""),
        b'{"a": {"b": [[1, 2]]}, "list": [[1, [2]]]}': ("accepted", None, "[1,[2]]"),
        b'{"a": "\\u007b\\"b\\": [1, 2]}", "list": [3.10]}': ("accepted", None, "3.10"),
        b'{"a": {"b": [1, 2.0]}}': ("rejected", None, None),
    }
    rows = parse_records(make_log_lines(spark, cases), record_format).collect()
    assert [(row.outcome, row.number, row.text) for row in rows] == list(cases.values())


def test_json_keys_are_case_sensitive(spark):
    record_format = RecordFormat(
        {"one": "int", "other": "int", "again": "string"},
        ["$.key", "$.KEY", "$['key']"],
    )
    parsed_df = parse_records(
        make_log_lines(spark, [b'{"KEY": 2, "key": 1}']), record_format
    )
    assert_rows_equal(parsed_df.select(*record_format.types), [(1, 2, "1")])


@pytest.mark.parametrize(
    ("types", "paths", "complaint"),
    [
        ({"a": "int", "b": "int"}, ["$.a"], "1 paths for 2 columns"),
        ({"a": "int"}, ["$.a[*]"], "not a path"),
        ({"a": "date"}, ["$.a"], "only text and numbers"),
        ({"Reason": "string"}, ["$.a"], "taken by the load"),
    ],
)
def test_invalid_record_format_fails_on_construction(types, paths, complaint):
    with pytest.raises(ValueError, match=complaint):
        RecordFormat(types, paths)


def test_reads_jsonpaths_file(spark, tmp_path):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": ["$.b", "$.a"]}))
    assert read_path_list(spark, str(tmp_path / "paths.json")) == ("$.b", "$.a")


def test_count_json_keys_reports_every_json_type(spark):
    contents = [
        b'{"ts": "1", "a": [], "b": {}, "c": null, "d": false}',
        b'{"ts": 1e3}',
        b'{"ts": 1}',
        b"[]",
    ]
    assert_rows_equal(
        count_json_keys(make_log_lines(spark, contents), EVENT_FORMAT),
        [
            ("ts", "string", 1, True),
            ("ts", "number", 2, True),
            ("a", "array", 1, False),
            ("b", "object", 1, False),
            ("c", "null", 1, False),
            ("d", "boolean", 1, False),
        ],
    )


def test_reads_folders_recursively_and_preserves_raw_bytes(spark, tmp_path):
    (tmp_path / "A/B/C").mkdir(parents=True)
    (tmp_path / "A/B/C/deep.json").write_bytes(b"one\r\n\n\xff")
    (tmp_path / "top.json").write_bytes(b"two\n")
    lines = read_log_folder(spark, str(tmp_path)).collect()
    assert sorted(line.content for line in lines) == [b"", b"one\r", b"two", b"\xff"]
    assert len({line.line_id for line in lines}) == 4
    assert_rows_equal(
        read_catalog_folder(spark, str(tmp_path)).select("content"),
        [(b"one\r\n\n\xff",), (b"two\n",)],
    )


def test_filtering_on_outcome_parses_json_once(spark, tmp_path):
    (tmp_path / "log.json").write_text("{}")
    accepted_df = parse_records(
        read_log_folder(spark, str(tmp_path)), EVENT_FORMAT
    ).filter("outcome = 'accepted'")
    assert get_executed_plan(accepted_df).count("from_json") == 1


def test_reads_empty_and_hidden_files_but_skips_markers_and_temp_files(spark, tmp_path):
    root = tmp_path / "a [b]+%"
    data_files = {
        "a.json": b"1",
        "empty.json": b"",
        "_b.json": b"2",
        "A/_empty": b"",
        "A/B/C/_/é x": b"3",
        "_k=v": b"4",
    }
    for name, content in (
        data_files | dict.fromkeys(["_SUCCESS", "_temporary/_0/x", ".half.json"], b"no")
    ).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    expected = [
        (f"file:{root}/{name}", content) for name, content in data_files.items()
    ]
    assert_rows_equal(
        read_catalog_folder(spark, str(root)).select("file_path", "content"), expected
    )
    assert_rows_equal(
        read_log_folder(spark, str(root)).select("file_path", "content"),
        [row for row in expected if row[1]],
    )


def test_hidden_files_are_split_and_read_in_place(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_paths_before = set(checkpoint_dir.rglob("*"))
    root = tmp_path / "log"
    lines = [b"line %d" % i for i in range(2000)]
    files = {
        "_day/a.json": b"\n".join(lines),
        "_b.json.gz": gzip.compress(b"one\r\ntwo\n"),
    }
    (root / "_day").mkdir(parents=True)
    for name, content in files.items():
        (root / name).write_bytes(content)
        os.utime(root / name, (0, 86_400))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        log_df = read_log_folder(spark, str(root))
        assert_rows_equal(
            log_df.select("content"), [(line,) for line in [*lines, b"one\r", b"two"]]
        )
        file_partitions = log_df.selectExpr(
            "file_path", "spark_partition_id() AS task"
        ).collect()
        assert (
            len(
                {
                    row.task
                    for row in file_partitions
                    if row.file_path.endswith("a.json")
                }
            )
            > 1
        )
        files_df = read_catalog_folder(spark, str(root)).selectExpr(
            "file_path", "string(modified_at)", "content"
        )
        assert_rows_equal(
            files_df,
            [
                (f"file:{root}/{name}", "1970-01-02 00:00:00", raw_bytes)
                for name, raw_bytes in files.items()
            ],
        )
    assert set(checkpoint_dir.rglob("*")) == checkpoint_paths_before
