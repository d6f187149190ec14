"""Tests for ordered lists of files with mixed encodings, using synthetic lines."""

from __future__ import annotations

import pytest

from linemill import VerificationError, concat_files, sort_and_verify, verify_sorted
from linemill.jobs.concat import concat_to_file
from linemill.sources import text
from tests.awkward import BOM
from tests.model import rows_shuffled, stored_lines, collect_tuples, write_file

ENCODINGS = ["UTF-16LE", "UTF-8", "UTF-32BE", "UTF-16BE", "UTF-32LE"]


def lines_of(name, count=300):
    """Generate lines with U+0A0D and U+0D0A, whose UTF-16 encodings contain CR and LF bytes."""
    return [
        f"{-number}. {name} \u0a0d\u0d0a \U0001f9ed" if number % 9 else ""
        for number in range(count)
    ]


def write_encoded(path, lines, encoding):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((BOM + "".join(f"{line}\r\n" for line in lines)).encode(encoding))
    return path


@pytest.fixture
def mixed(tmp_path):
    """Return input paths (a directory, two of its files, and a BOM-only file) and the expected lines for each."""
    input_dir = tmp_path / "in 100% [\u00e9]"
    files = [
        write_encoded(input_dir / f"{i} %41+'{encoding}", lines_of(encoding), encoding)
        for i, encoding in enumerate(ENCODINGS)
    ]
    paths = [
        files[2],
        input_dir,
        write_encoded(tmp_path / "mark", [], "UTF-16LE"),
        files[1],
    ]
    return paths, [
        lines_of("UTF-32BE"),
        sum(map(lines_of, ENCODINGS), []),
        [],
        lines_of("UTF-8"),
    ]


def test_concat_writes_utf8_without_shuffling_lines(spark, tmp_path, mixed):
    paths, contents = mixed
    with rows_shuffled(spark) as shuffle_counts:
        concat_to_file(spark, paths, tmp_path / "out")
    assert (
        stored_lines(tmp_path / "out") == sum(contents, []) and max(shuffle_counts) < 20
    )
    assert [row.value for row in concat_files(spark, paths).collect()] == sum(
        contents, []
    )


def test_sort_and_verify_supports_utf16_and_utf32(spark, tmp_path, mixed):
    (_, input_dir, *_), (_, lines, *_) = mixed
    record_count = sum(map(bool, lines))
    counts = [
        row[:3]
        for row in collect_tuples(sort_and_verify(spark, input_dir, tmp_path / "out"))
    ]
    assert counts == [
        ("input", len(lines), record_count),
        ("output", record_count, record_count),
    ]


def test_verification_detects_omitted_utf16_file(spark, tmp_path):
    write_encoded(tmp_path / "in/wide", ["2. b"], "UTF-16LE")
    write_file(tmp_path / "in/plain", ["1. a"])
    with pytest.raises(VerificationError, match="lost or gained"):
        verify_sorted(spark, tmp_path / "in", write_file(tmp_path / "out", ["1. a"]))
