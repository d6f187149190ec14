"""Tests for reading and writing text files. The malformed byte sequences are synthetic test data."""

from __future__ import annotations

import gzip
import random
import re

import pytest

from linemill import concat_files, concat_to_file, read_output, scan_lines, write_lines
from linemill.jobs.concat import concat_lists, read_concatenated
from linemill.sources import files
from linemill.sources.blobs import write_blobs
from linemill.sources.text import TextFolder
from tests.awkward import BOM
from tests.model import (
    create_df,
    list_part_files,
    get_physical_plan,
    rows_shuffled,
    read_dataset_bytes,
    stored_lines,
    collect_tuples,
    write_file,
)


def lines_of(content: bytes) -> list[str]:
    lines = re.split(r"\r\n|\r|\n", content.decode(errors="replace").removeprefix(BOM))
    return lines if lines[-1] else lines[:-1]


def test_arbitrary_bytes_decode_consistently_across_input_splits(
    spark, tmp_path, small_splits
):
    rng = random.Random(1)
    byte_sequences = [
        b"\r",
        b"\n",
        b"\r\n",
        b"a",
        b"\xc2\x85",
        b"\xe2\x80\xa8",
        BOM.encode(),
    ]
    byte_sequences += [b"\xe2\x82", b"\xc0\xaf", b"\xff"]
    contents = {
        "empty": b"",
        "mark only": BOM.encode(),
        "mixed [1]+%41": BOM.encode() + b"1. A\r\n2. B\r3. C",
        "deep/er/long": b"".join(rng.choices(byte_sequences, k=10_000)),
    }
    write_blobs(
        create_df(spark, contents.items(), "name STRING, content BINARY"),
        tmp_path / "in {box}",
    )
    folder = TextFolder(spark, tmp_path / "in {box}")
    assert {
        name: (tmp_path / "in {box}" / name).read_bytes() for name in contents
    } == contents
    assert sorted(collect_tuples(folder.files())) == sorted(
        (name,) for name in contents
    )
    assert sorted(collect_tuples(folder.numbered_lines())) == sorted(
        (name, *line)
        for name, content in contents.items()
        for line in enumerate(lines_of(content), 1)
    )


@pytest.mark.parametrize("name", ["../outside", "/absolute", "a/_hidden", ""])
def test_write_blobs_rejects_unsafe_or_hidden_paths(spark, tmp_path, name):
    with pytest.raises(Exception, match="not a plain relative path"):
        write_blobs(
            create_df(spark, [(name, b"")], "name STRING, content BINARY"),
            tmp_path / "in",
        )


@pytest.mark.parametrize("broadcast", [True, False])
def test_lines_are_numbered_across_files_in_filename_order(
    spark, tmp_path, small_splits, no_broadcast, monkeypatch, broadcast
):
    monkeypatch.setattr(files, "MAX_BROADCAST_FILES", 10 if broadcast else 1)
    contents = {
        "a": ["small"],
        "b": [f"line {index}" for index in range(900)],
        "c": ["", "end"],
    }
    for name, lines in contents.items():
        write_file(tmp_path / name, lines)
    numbered_df = scan_lines(spark, tmp_path, line_numbers=True)
    assert ("BroadcastHashJoin" in get_physical_plan(numbered_df)) == broadcast
    assert sorted(collect_tuples(numbered_df)) == list(
        enumerate([*contents["a"], *contents["b"], *contents["c"]], 1)
    )


@pytest.mark.parametrize("join_parts", [False, True])
def test_narrowed_folder_reads_only_selected_files(spark, tmp_path, join_parts):
    selected_file, excluded_file = (
        write_file(tmp_path / "in" / name, [name])
        for name in ("50% \u00e9+[1]", "other")
    )
    folder = TextFolder(spark, tmp_path / "in", join_parts).narrowed(
        create_df(spark, [(selected_file.name,)], "file STRING")
    )
    excluded_file.rename(tmp_path / "gone")
    assert collect_tuples(folder.numbered_lines()) == [
        (selected_file.name, 1, selected_file.name)
    ]


def test_paths_are_not_expanded_as_globs(spark, tmp_path):
    write_file(tmp_path / "g1.txt", ["wrong"])
    assert collect_tuples(
        scan_lines(spark, write_file(tmp_path / "g[1].txt", ["right"]))
    ) == [("right",)]


def test_reads_compressed_input(spark, tmp_path):
    (tmp_path / "lines.txt.gz").write_bytes(gzip.compress(b"1. A\n"))
    assert collect_tuples(scan_lines(spark, tmp_path)) == [("1. A",)]


def test_rejects_unreadable_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="input path must not be blank"):
        scan_lines(spark, " \xa0")
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        scan_lines(spark, tmp_path / "absent.txt")
    with pytest.raises(ValueError, match="would skip"):
        scan_lines(spark, write_file(tmp_path / "_hidden.txt", ["1. A"]))
    with pytest.raises(ValueError, match="not a finished output"):
        read_output(spark, tmp_path)


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_write_preserves_order_and_content_and_overwrites_existing_output(
    spark, tmp_path, line_sep
):
    values = [f"{BOM}{index}" for index in range(20)] + [
        "",
        " padded ",
        '"quoted", \\',
        "\0",
        BOM,
    ]
    write_lines(spark.range(100).selectExpr("'earlier' AS value"), tmp_path)
    write_lines(create_df(spark, zip(values), "value STRING"), tmp_path, line_sep)
    assert (
        read_dataset_bytes(tmp_path)
        == "".join(value + line_sep for value in values).encode()
    )
    assert sorted(
        collect_tuples(read_output(spark, tmp_path, line_sep=line_sep))
    ) == list(enumerate(values, 1))


def test_empty_dataframe_produces_readable_output(spark, tmp_path):
    write_lines(spark.range(0).selectExpr("'' AS value"), tmp_path / "out")
    assert (
        list_part_files(tmp_path / "out")
        and collect_tuples(read_output(spark, tmp_path / "out")) == []
    )


@pytest.mark.parametrize("value", [None, "a\nb", "a\r"])
def test_write_rejects_nulls_and_line_breaks_and_preserves_existing_output(
    spark, tmp_path, value
):
    write_lines(create_df(spark, [("earlier",)], "value STRING"), tmp_path)
    with pytest.raises(Exception, match="must not be null or hold CR or LF"):
        write_lines(create_df(spark, [("fine",), (value,)], "value STRING"), tmp_path)
    assert collect_tuples(read_output(spark, tmp_path)) == [(1, "earlier")]


@pytest.mark.parametrize(
    "name",
    [
        "thesis.txt",
        "_notes.txt",
        "day=1/data.csv",
        "day=1/part-0.txt",
        "part-0.parquet",
    ],
)
def test_write_does_not_overwrite_unmanaged_files_in_committed_output(
    spark, tmp_path, name
):
    lines_df = create_df(spark, [("a",)], "value STRING")
    write_lines(lines_df, tmp_path)
    unmanaged_file = write_file(tmp_path / name, ["only copy"])
    with pytest.raises(ValueError, match=name):
        write_lines(lines_df, tmp_path)
    assert unmanaged_file.read_text() == "only copy\n"


def test_read_output_numbers_lines_globally_per_partition_or_for_single_partition(
    spark, tmp_path
):
    for _ in range(2):
        write_lines(
            spark.range(4).selectExpr("id DIV 2 AS half", "string(id) AS value"),
            tmp_path,
            by=["half"],
        )
    assert sorted(collect_tuples(read_output(spark, tmp_path))) == list(
        enumerate("0123", 1)
    )
    assert sorted(collect_tuples(read_output(spark, tmp_path, {"half": "INT"})))[2] == (
        1,
        1,
        "2",
    )
    assert sorted(collect_tuples(read_output(spark, tmp_path / "half=1"))) == [
        (1, "2"),
        (2, "3"),
    ]


def test_write_rejects_invalid_arguments_without_side_effects(spark, tmp_path):
    lines_df = create_df(spark, [("a",)], "value STRING")
    unmanaged_file = write_file(tmp_path / "thesis.txt", ["only copy"])
    invalid_args = {
        "blank": ("", "\n"),
        "line_sep": (tmp_path / "out", ";"),
        "thesis": (tmp_path, "\n"),
    }
    for message, (path, line_sep) in invalid_args.items():
        with pytest.raises(ValueError, match=message):
            write_lines(lines_df, path, line_sep)
    assert list(tmp_path.iterdir()) == [unmanaged_file]


def test_write_rejects_output_path_overlapping_input(spark, tmp_path):
    write_lines(
        create_df(spark, [("only copy",)], "value STRING"), tmp_path / "my data"
    )
    with pytest.raises(ValueError, match="overlaps"):
        write_lines(scan_lines(spark, tmp_path / "my data"), tmp_path / "my data")
    assert stored_lines(tmp_path / "my data") == ["only copy"]


def test_concat_preserves_list_order_and_all_lines(spark, tmp_path, small_splits):
    long_file_lines = ["b", "", *map(str, range(600, 0, -1))]
    short_file = tmp_path / "z"
    short_file.write_bytes(b"no final line end")
    paths = [
        short_file,
        write_file(tmp_path / "folder/a", long_file_lines).parent,
        write_file(tmp_path / "empty", []),
        short_file,
    ]
    concat_to_file(spark, paths, tmp_path / "out", part_bytes=500)
    assert len(list_part_files(tmp_path / "out")) > 1
    assert stored_lines(tmp_path / "out") == [
        "no final line end",
        *long_file_lines,
        "no final line end",
    ]
    assert collect_tuples(concat_files(spark, paths))[-2:] == [
        (1, 602, "1"),
        (3, 1, "no final line end"),
    ]
    assert collect_tuples(
        concat_files(spark, [])
    ) == [] and "rangepartitioning" not in get_physical_plan(concat_files(spark, paths))
    concat_to_file(spark, [], tmp_path / "out")
    assert (
        list_part_files(tmp_path / "out")
        and collect_tuples(read_output(spark, tmp_path / "out")) == []
    )


@pytest.mark.parametrize(
    "part_bytes", [1, 900, 1 << 20], ids=["renamed", "mixed", "packed"]
)
def test_concat_does_not_shuffle_lines_for_any_part_size(
    spark, tmp_path, small_splits, part_bytes
):
    contents = {
        "once": [f"{BOM}{index}" for index in range(2000)],
        "twice": list(map(str, range(900))),
        "s": ["s"],
    }
    file_order = ["s", "twice", "once", "s", "twice"]
    paths = [
        write_file(tmp_path / name, ["first", *contents[name]]) for name in file_order
    ]
    with rows_shuffled(spark) as shuffle_counts:
        concat_to_file(spark, paths, tmp_path / "out", "\r\n", part_bytes)
    expected = [line for name in file_order for line in ["first", *contents[name]]]
    assert sorted(
        collect_tuples(read_output(spark, tmp_path / "out", line_sep="\r\n"))
    ) == list(enumerate(expected, 1))
    assert max(shuffle_counts) < len(expected) / 100 and all(
        path.is_file() for path in (tmp_path / "out").iterdir()
    )
    assert (len(list_part_files(tmp_path / "out")) == 1) == (part_bytes > 900)


def test_concat_does_not_shuffle_lines_for_long_lists_or_repeated_files(
    spark, tmp_path, small_splits, no_broadcast
):
    contents = {
        "hot": list(map(str, range(1500))),
        "own": list(map(str, range(-900, 0))),
        "s": ["s"],
        "empty": [],
    }
    for name, lines in {**contents, "unlisted": ["x"]}.items():
        write_file(tmp_path / "in" / name, lines)
    file_lists = {
        0: ["empty", "own", "empty", *["hot", "s"] * 10, "empty"],
        **dict.fromkeys(range(1, 9), ["hot"]),
    }
    entries = [
        (list_id, *entry)
        for list_id, names in file_lists.items()
        for entry in enumerate(names)
    ]
    with rows_shuffled(spark) as shuffle_counts:
        lists_df = create_df(
            spark, entries, "list_id BIGINT, list_pos BIGINT, file STRING"
        )
        concat_lists(lists_df, tmp_path / "in", tmp_path / "out", part_bytes=900)
    assert sorted(collect_tuples(read_concatenated(spark, tmp_path / "out"))) == [
        (list_id, line_no, *line)
        for list_id, names in file_lists.items()
        for line_no, line in enumerate(
            ((name, value) for name in names for value in contents[name]), 1
        )
    ]
    assert (
        max(shuffle_counts) < 200
        and len(list_part_files(tmp_path / "out/list_id=0")) > 50
    )


def test_concat_reports_first_missing_input_and_preserves_existing_output(
    spark, tmp_path
):
    existing_part = write_file(tmp_path / "out/part-00000.txt", ["earlier"])
    with pytest.raises(FileNotFoundError, match="first_absent"):
        concat_to_file(
            spark,
            [tmp_path / "first_absent", tmp_path / "second_absent"],
            existing_part.parent,
        )
    assert existing_part.exists()


def test_concat_overwrites_output_only_for_successful_lists(spark, tmp_path):
    def concatenate(*entries):
        lists_df = create_df(
            spark, entries, "list_id BIGINT, list_pos BIGINT, file STRING"
        )
        concat_lists(lists_df, tmp_path / "in", tmp_path / "out")
        return [
            stored_lines(tmp_path / f"out/list_id={list_id}") for list_id in (1, 2, 3)
        ]

    for name, lines in {"a": ["from a"], "b": ["from b"], "empty": []}.items():
        write_file(tmp_path / "in" / name, lines)
    assert concatenate((1, 0, "a"), (2, 0, "a"), (3, 0, "a")) == [["from a"]] * 3
    assert concatenate((1, 0, "b"), (2, 0, "b"), (2, 1, "absent"), (3, 0, "empty")) == [
        ["from b"],
        ["from a"],
        [],
    ]
    concatenate((4, 0, "empty"))
    assert collect_tuples(read_output(spark, tmp_path / "out/list_id=4")) == []
