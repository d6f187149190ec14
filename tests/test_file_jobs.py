"""Tests and helpers for file-based jobs: mixed-encoding sorts, job requests, and partition repair."""

from __future__ import annotations

import random
import zlib

import pytest

from linemill import VerificationError, sort_mixed_encodings
from linemill.jobs.repair import repair_pieces, write_pieces
from tests.awkward import BOM, generate_edge_case_lines
from tests.model import (
    list_part_files,
    rows_shuffled,
    sorted_lines,
    stored_lines,
    collect_tuples,
    weighted_checksum,
    write_file,
)


@pytest.mark.parametrize("split_bytes", [52, 1 << 20])
def test_output_is_independent_of_encoding_and_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    all_lines = []
    expected = [("empty", "UTF-8", 0, 0, 0, 0)]
    write_file(tmp_path / "in/empty", [])
    for name in (
        "UTF-8",
        "UTF-16LE",
        "UTF-16BE",
        "UTF-32LE",
        "UTF-32BE",
        "UTF-8 unmarked",
    ):
        # In UTF-16 and UTF-32, the first line contains line feed bytes that are not aligned to a code unit.
        lines = [
            "1. ੁ一ੁ\U00010000ੁ",
            *(line or "junk" for line in generate_edge_case_lines(rng, 300)),
        ]
        text = (
            "".join(line + rng.choice(["\n", "\r", "\r\n"]) for line in lines[:-1])
            + lines[-1]
        )
        encoding, _, no_bom = name.partition(" ")
        size = (tmp_path / "in" / name).write_bytes(
            (text if no_bom else BOM + text).encode(encoding)
        )
        valid_lines = sorted_lines(lines)
        checksum = sum(zlib.crc32(line.encode()) for line in valid_lines)
        expected.append(
            (
                name,
                encoding,
                size,
                len(valid_lines),
                len(lines) - len(valid_lines),
                checksum,
            )
        )
        all_lines += lines
    report = sort_mixed_encodings(spark, tmp_path / "in", tmp_path / "out", split_bytes)
    assert sorted(collect_tuples(report)) == sorted(expected)
    assert stored_lines(tmp_path / "out") == sorted_lines(all_lines)


def sort(source, target):
    return "2", source, target, None, None, "1", "1"


def make_generation_settings(target, count):
    return "1", None, target, count, "2", None, None


def read_files(directory):
    paths = (path for path in directory.rglob("*") if path.is_file())
    return {
        str(path.relative_to(directory)): path.read_text().splitlines()
        for path in paths
    }


def test_repair_rebuilds_only_missing_or_corrupt_partitions_and_requires_same_input(
    spark, tmp_path
):
    lines = [f"{min(number % 3000, 2000)}. text" for number in range(9005)]
    source = write_file(tmp_path / "in", lines)
    dataset = tmp_path / "pieces"
    write_pieces(spark, source, dataset, pieces=20)
    partition_dirs = [dataset / f"piece_no={piece_no}" for piece_no in range(20)]
    original_contents = list(map(stored_lines, partition_dirs))
    intact_parts = list_part_files(partition_dirs[15])

    # Deliberately remove or corrupt partitions. Partitions 14 to 19 contain duplicates of a single record.
    for piece_no in (0, 16):
        partition_dirs[piece_no].rename(tmp_path / f"lost-{piece_no}")
    for piece_no, corrupt in {
        3: lambda lines: lines[::-1],
        7: lambda lines: [],
        19: lambda lines: lines[:-1],
    }.items():
        for part in list_part_files(partition_dirs[piece_no]):
            write_file(part, corrupt(part.read_text().splitlines()))
    with pytest.raises(VerificationError, match="no longer gives"):
        repair_pieces(spark, write_file(tmp_path / "other", lines[1:]), dataset)
    assert not partition_dirs[16].exists()

    initial_statuses = {
        0: "missing",
        16: "missing",
        3: "damaged",
        7: "damaged",
        19: "damaged",
    }
    for expected in (initial_statuses, {}):
        with rows_shuffled(spark) as shuffle_counts:
            report = sorted(collect_tuples(repair_pieces(spark, source, dataset)))
        assert [row[:2] for row in report] == [
            (piece_no, expected.get(piece_no, "intact")) for piece_no in range(20)
        ]
        assert [row[2:] for row in report] == [
            (len(partition), weighted_checksum(partition))
            for partition in original_contents
        ]
        assert max(shuffle_counts) < len(lines) * 0.6
    assert (
        list(map(stored_lines, partition_dirs)) == original_contents
        and list_part_files(partition_dirs[15]) == intact_parts
    )
    assert (
        sum(original_contents, []) == sorted_lines(lines)
        and list(map(len, original_contents)) == [451] * 5 + [450] * 15
    )
