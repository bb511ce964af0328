"""Test listing and reading directory trees in Spark tasks. All file contents, including corrupt data, are synthetic."""

from __future__ import annotations

import bz2
import gzip
import json

import pytest

from playstar.plans import new_files
from playstar.sources import trees
from playstar.sources.folders import SourceFiles
from playstar.sources.trees import FileTree
from tests.support import assert_rows_equal, make_log_line, make_play, song


def write(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def test_small_files_are_loaded_without_collecting_paths_on_driver(
    warehouse, tmp_path, monkeypatch
):
    catalog_files = {
        f"catalog/{i % 3}/{i}.json": json.dumps(song()).encode() for i in range(20)
    }
    write(tmp_path, catalog_files | {"log/_a.json": make_log_line(make_play())})
    recorded_paths = []
    original_init = SourceFiles.__init__

    def record_paths_and_init(self, spark, visible, hidden):
        recorded_paths.extend([*visible, *hidden])
        original_init(self, spark, visible, hidden)

    monkeypatch.setattr(SourceFiles, "__init__", record_paths_and_init)
    results = new_files.load_new_files(
        warehouse, str(tmp_path / "log"), str(tmp_path / "catalog")
    )
    assert [result.accepted_count for result in results] == [
        1,
        20,
    ] and recorded_paths == []


@pytest.mark.parametrize("in_tasks", [True, False])
def test_file_tree_matches_spark_file_reader(spark, tmp_path, monkeypatch, in_tasks):
    root, bom = tmp_path / "a [b]+%", b"\xef\xbb\xbf"
    uncompressed = {
        "a": b"one\r\n\n\xff",
        "empty": b"",
        "A/B/_/é x": b"\n",
        "C/marked": (bom + b"1\n") * 2,
        "C/mark": bom,
    }
    compressed_or_large = {
        "_b.gz": gzip.compress(b"2\n3"),
        "c.bz2": bz2.compress(b"4\n"),
        "_large": b"5\n" * 99,
    }
    write(
        root,
        uncompressed
        | compressed_or_large
        | dict.fromkeys(["_SUCCESS", "_temporary/x", ".half", "d._COPYING_"], b"no"),
    )
    monkeypatch.setattr(trees, "_FURTHER_FOLDERS", 1)
    monkeypatch.setattr(trees, "_SMALL_FILE_BYTES", 100)
    if not in_tasks:
        monkeypatch.setattr(trees, "_arrow_can_list", lambda root: False)
    tree = FileTree.below(spark, str(root))
    source_files = SourceFiles.below(spark, str(root))
    assert tree.open_in_tasks == in_tasks
    assert_rows_equal(
        tree.listing(),
        [(f"file:{root}/{name}",) for name in uncompressed | compressed_or_large],
    )
    assert_rows_equal(tree.lines(), source_files.lines())
    assert_rows_equal(tree.contents(), source_files.contents())
