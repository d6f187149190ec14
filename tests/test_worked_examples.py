"""Tests for search and report queries on small inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from linemill.operators import joins
from linemill.plans import auditing, delivery, merging, searching
from linemill.session import temporary_settings
from linemill.sources.tables import SCHEMAS
from tests.awkward import write_rows
from tests.model import collect_tuples

# Sorted order: (1, "B"), (2, "a") twice, (10, "a"), (-3, "ab"), (5, "b").
RECORDS = [(10, "a"), (2, "a"), (5, "b"), (1, "B"), (-3, "ab"), (2, "a")]
TYPED_ROWS = [(0, *record) for record in RECORDS]


def lines_of(*files):
    return [
        (file_id, *line)
        for file_id, lines in enumerate(files, 1)
        for line in enumerate(lines, 1)
    ]


RAW_LINES = lines_of([f"{number}. {text}" for number, text in RECORDS] + ["junk"])


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that writes the given input tables, runs a query, and returns its sorted rows."""

    def run_query(query, **tables):
        for name, schema in SCHEMAS.items():
            write_rows(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            return sorted(collect_tuples(query(spark, str(tmp_path))))

    return run_query


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_point_lookups(answer, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", broadcast_bytes)
    keys = [(2, "a"), (3, "a"), (0, ""), (0, "c")]
    lookups = [
        (lookup_id, "point", *key, None, None) for lookup_id, key in enumerate(keys)
    ]
    expected = [
        (0, 2, 2, 2, "a"),
        (1, 4, 0, 10, "a"),
        (2, 1, 0, 1, "B"),
        (3, 7, 0, None, None),
    ]
    assert (
        answer(searching.lookup_records, typed_records=TYPED_ROWS, lookups=lookups)
        == expected
    )


def test_range_lookups_and_reads(answer):
    ranges = [
        (0, 2, "a", 10, "a"),
        (1, 3, "a", 9, "a"),
        (2, 5, "b", 1, "B"),
        (3, 5, "b", 0, "z"),
    ]
    lookups = [(range_id, "range", *bounds) for range_id, *bounds in ranges]
    expected = [(0, 3, 2, 4), (1, 0, None, None), (2, 0, None, None), (3, 1, 6, 6)]
    assert (
        answer(searching.lookup_ranges, typed_records=TYPED_ROWS, lookups=lookups)
        == expected
    )
    expected = [(0, 2, "2. a"), (0, 3, "2. a"), (0, 4, "10. a"), (3, 6, "5. b")]
    assert (
        answer(delivery.read_key_range, raw_lines=RAW_LINES, key_ranges=ranges)
        == expected
    )


def test_prefix_lookups(answer):
    lookups = [
        (lookup_id, "prefix", None, prefix, None, None)
        for lookup_id, prefix in enumerate(["a", "", "A", "ab"])
    ]
    expected = [(0, 4, 2, 2), (1, 6, 4, 1), (2, 0, 0, None), (3, 1, 1, 5)]
    assert (
        answer(searching.lookup_prefixes, typed_records=TYPED_ROWS, lookups=lookups)
        == expected
    )


def test_percentiles(answer):
    rows = answer(searching.percentile_records, raw_lines=RAW_LINES)
    expected = [
        (0, 1, 1, "B"),
        (16, 1, 1, "B"),
        (17, 2, 2, "a"),
        (50, 3, 2, "a"),
        (51, 4, 10, "a"),
        (100, 6, 5, "b"),
    ]
    assert len(rows) == 101 and [rows[pct] for pct, *_ in expected] == expected


def test_text_index_and_head_and_tail(answer):
    expected = [
        ("B", 1, 1, 1, 1, 1, 1),
        ("a", 2, 4, 3, 2, 2, 10),
        ("ab", 5, 5, 1, 1, -3, -3),
        ("b", 6, 6, 1, 1, 5, 5),
    ]
    assert answer(searching.text_directory, raw_lines=RAW_LINES) == expected
    head_tail_rows = answer(searching.head_and_tail, raw_lines=RAW_LINES)
    assert len(head_tail_rows) == 12 and head_tail_rows[::6] == [
        ("head", 1, "1. B"),
        ("tail", 1, "5. b"),
    ]


def test_prefix_buckets(answer):
    expected = [
        ("B", False, 1, 1),
        ("a", True, 3, 1),
        ("ab", False, 1, 1),
        ("b", False, 1, 1),
    ]
    assert answer(delivery.prefix_buckets, typed_records=TYPED_ROWS) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_runs_sharing_boundary_key_form_overlap_group(
    answer, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", broadcast_bytes)
    runs = [
        (7, *line)
        for line in lines_of(["1. a", "1. c"], ["1. x"], ["1. c", "1. d"], ["2. d"])
    ]
    expected = [(7, 1, 1, 2, 4), (7, 2, 3, 1, 1), (7, 3, 1, 2, 4), (7, 4, 2, 1, 1)]
    assert answer(merging.run_overlap_groups, run_lines=runs) == expected


def test_missing_line_ranges_stop_at_first_end_marker(answer):
    received_lines = [
        (1, 3, False),
        (1, 4, None),
        (1, 9, True),
        (1, 20, True),
        (2, 1, False),
        (2, 3, False),
        (2, 3, False),
    ]
    feed = [
        (upload_id, line_no, "", is_last, None, 0)
        for upload_id, line_no, is_last in received_lines
    ]
    assert answer(auditing.missing_line_ranges, line_feed=feed) == [
        (1, 1, 2),
        (1, 5, 8),
        (2, 2, 2),
    ]


def test_sortedness_reports(answer):
    lines = lines_of(["1. b", "2. b", "junk", "1. a", "1. c", "1. c"], [None])
    runs = [(7, *line) for line in lines]
    assert answer(auditing.check_sorted, run_lines=runs) == [
        (7, 1, 6, 1, 1, 4, False),
        (7, 2, 1, 1, 0, None, True),
    ]
    assert answer(auditing.presortedness_report, raw_lines=lines) == [
        (1, 5, 2, 3, 3, 2)
    ]


def test_quality_and_uniformity_reports(answer):
    lines = lines_of(["1. a", "+2.a", "999999999. a", "0. \u00e9", None])
    expected = [(1, None, 5, 1, 1, 2, 12, 0.2), (2, "empty", 0, 0, 0, 0, 0, None)]
    assert (
        answer(
            auditing.file_quality_report,
            raw_lines=lines,
            input_files=[(2, "empty", None)],
        )
        == expected
    )
    assert answer(auditing.uniformity_report, raw_lines=lines) == [
        pytest.approx((1, 4, 2, 1, 1.0, 12.0))
    ]


def test_encoding_report(answer):
    # The second file intentionally contains a truncated UTF-8 sequence.
    blobs = [(1, None, b"\xef\xbb\xbfa\r\nb\n\rc"), (2, None, b"\xe2\x82\n")]
    expected = [
        (1, 10, True, 1, 1, 1, True, 4, True),
        (2, 3, False, 0, 1, 0, False, 1, False),
    ]
    assert answer(auditing.encoding_report, file_blobs=blobs) == expected


def test_diff_ignores_order_and_formatting(answer):
    runs = [
        (7, *line) for line in lines_of(["+01.B", "2. a", "10. a", "-3. ab", "5. B"])
    ]
    expected = [(2, "a", 2, 1), (5, "B", 0, 1), (5, "b", 1, 0)]
    assert (
        answer(auditing.diff_datasets, raw_lines=RAW_LINES, run_lines=runs) == expected
    )
