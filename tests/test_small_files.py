from __future__ import annotations

import gzip
import random

import pytest
from linemill.operators.plan_facts import is_broadcastable
from linemill.sources import filesystem, small_files
from linemill.sources.filesystem import PART_PREFIX, Location
from linemill.sources.listing import list_files
from linemill.sources.text import TextFolder, read_output
from tests.model import collect_tuples, write_file


def test_small_file_reader_matches_spark_text_reader(spark, tmp_path, monkeypatch):
    # The invalid byte sequences are synthetic test data.
    tokens = [
        b"\n",
        b"\r",
        b"\r\n",
        b"1. a",
        b"\xef\xbb\xbf",
        b"\xe2\x82",
        b"\xff",
        b"\0",
        b"long" * 9,
    ]
    rng = random.Random(0)
    folder = tmp_path / "it's 50% [in]"
    names = [
        *map(str, range(60)),
        "a/\u00e9 +%20",
        "_note",
        ".hidden/x",
        *(f"p/{PART_PREFIX}-{n}" for n in range(9)),
    ]
    for name in names:
        write_file(folder / name, []).write_bytes(
            b"".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 20])))
        )

    def read_contents():
        text_folder = TextFolder(spark, folder, join_parts=True)
        dfs = (
            text_folder.files(),
            text_folder.numbered_lines(),
            text_folder.lines().drop("place"),
        )
        return [sorted(collect_tuples(df)) for df in dfs], bool(
            text_folder.lines().inputFiles()
        )

    expected, uses_file_scan = read_contents()
    monkeypatch.setattr(filesystem, "_MOST_FILES_WALKED", 0)
    monkeypatch.setattr(small_files, "SPLIT_BYTES", 11)
    assert uses_file_scan and read_contents() == (expected, False)


def test_decompresses_gzip_files_in_large_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "_MOST_FILES_WALKED", 0)
    write_file(tmp_path / "a", ["1. a"])
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"2. b\n"))
    assert sorted(collect_tuples(TextFolder(spark, tmp_path).numbered_lines())) == [
        ("a", 1, "1. a"),
        ("b.gz", 1, "2. b"),
    ]


def test_file_listing_is_not_broadcastable(spark, tmp_path):
    assert not is_broadcastable(list_files(Location(spark, tmp_path)))
