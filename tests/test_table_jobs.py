"""Tests for the on-disk output and rerun behavior of table jobs."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime

import pytest

from linemill.jobs import cleaning, exporting, loading, requested, splitting
from linemill.jobs.compaction import Compaction
from linemill.jobs.edits import LineTable
from linemill.jobs.incremental import SortedDataset
from linemill.jobs.indexing import read_between, write_indexed
from linemill.jobs.sort import sort_unique
from linemill.operators import comparison
from linemill.operators.records import RECORD_SCHEMA
from linemill.sources.keyed_table import KeyedTable, keep_latest_per_key
from linemill.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_records
from tests.model import (
    create_df,
    order_key,
    list_part_files,
    rows_shuffled,
    read_dataset_bytes,
    stored_lines,
    collect_tuples,
    write_file,
)

RECORDS = generate_edge_case_records(random.Random(1), 1500)
SORTED_LINES = [f"{number}. {text}" for number, text in sorted(RECORDS, key=order_key)]


def day(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month, tzinfo=UTC)


def create_lines_df(spark, lines_by_file: dict[int, list[str | None]]):
    rows = [
        (file_id, *line)
        for file_id, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    return create_df(spark, rows, SCHEMAS["raw_lines"])


def create_files_df(spark, landing_times: dict[int, datetime | None]):
    return create_df(
        spark,
        [
            (file_id, f"file{file_id}", landed_at)
            for file_id, landed_at in landing_times.items()
        ],
        SCHEMAS["input_files"],
    )


def test_index_offsets_point_to_indexed_lines(spark, tmp_path):
    index = sorted(
        collect_tuples(
            write_indexed(create_df(spark, RECORDS, RECORD_SCHEMA), tmp_path, every=7)
        )
    )
    content = read_dataset_bytes(tmp_path)
    assert stored_lines(tmp_path) == SORTED_LINES and [
        entry[0] for entry in index
    ] == list(range(1, 1501, 7))
    for line_no, offset, number, text in index:
        assert content.count(b"\n", 0, offset) == line_no - 1
        assert content.startswith(f"{number}. {text}\n".encode(), offset)


def test_key_range_read_prunes_part_files(spark, tmp_path):
    write_indexed(create_df(spark, RECORDS, RECORD_SCHEMA), tmp_path, every=7)
    min_key, *_, max_key = sorted(RECORDS, key=order_key)
    narrow_range = (0, "word10"), (5, "word12")
    for low, high in [
        narrow_range,
        narrow_range[::-1],
        ((7, "hot"),) * 2,
        (min_key, min_key),
        (min_key, max_key),
        ((0, "z"), max_key),
    ]:
        expected = [
            record
            for record in RECORDS
            if order_key(low) <= order_key(record) <= order_key(high)
        ]
        assert sorted(
            collect_tuples(read_between(spark, tmp_path, low, high))
        ) == sorted(expected)
    assert (
        len(read_between(spark, tmp_path, *narrow_range).inputFiles())
        <= 2
        < len(list_part_files(tmp_path))
    )


def test_split_writes_one_file_per_piece_matching_manifest(spark, tmp_path):
    records_df = create_df(spark, [*RECORDS, (1, "m" * 9000)], RECORD_SCHEMA)
    with rows_shuffled(spark) as shuffle_counts:
        manifest = sorted(
            collect_tuples(
                splitting.split_sorted_by_size(
                    records_df, tmp_path, pieces=2, max_piece_bytes=3000
                )
            )
        )
    assert (
        manifest[-1][0] >= len(manifest) > 8
        and shuffle_counts.count(len(RECORDS) + 1) == 2
    )
    written_lines = []
    for piece_no, first_line, line_count, byte_count in manifest:
        (part,) = list_part_files(tmp_path / f"piece_no={piece_no}")
        lines = stored_lines(part.parent)
        assert (first_line, line_count, byte_count) == (
            len(written_lines) + 1,
            len(lines),
            part.stat().st_size,
        )
        written_lines += lines
    assert [line for line in written_lines if len(line) < 9000] == SORTED_LINES


def test_reshard_handles_fewer_lines_than_shards_and_rejects_zero_shards(
    spark, tmp_path
):
    lines_df = create_lines_df(spark, {2: ["c"], 1: ["a", None]})
    splitting.reshard_lines(lines_df, ["file_id", "line_no"], tmp_path)
    assert [stored_lines(shard) for shard in sorted(tmp_path.glob("shard=*"))] == [
        ["a"],
        [""],
        ["c"],
    ]
    with pytest.raises(ValueError, match="shards"):
        splitting.reshard_lines(lines_df, ["file_id", "line_no"], tmp_path, shards=0)


def test_sort_unique_removes_duplicates(spark, tmp_path):
    sort_unique(create_df(spark, RECORDS, RECORD_SCHEMA), tmp_path)
    assert stored_lines(tmp_path) == list(dict.fromkeys(SORTED_LINES))


def test_cleaning_preserves_order_and_quarantines_malformed_lines(spark, tmp_path):
    lines_df = create_lines_df(spark, {2: ["1. a"], 1: [" +9.z ", None, "5.", "3. y"]})
    cleaning.normalize_files(lines_df, tmp_path / "text")
    assert stored_lines(tmp_path / "text") == ["9. z", "3. y", "1. a"]
    assert cleaning.quarantine_malformed(
        lines_df, tmp_path / "clean", tmp_path / "quarantine"
    ) == (3, 2)
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert sorted(collect_tuples(clean_df)) == [
        (1, 1, 9, "z"),
        (1, 4, 3, "y"),
        (2, 1, 1, "a"),
    ]


def test_exports_report_dropped_row_counts(spark, tmp_path):
    typed_df = create_df(
        spark,
        [(2, " b "), (1, ""), (None, "a"), (3, None), (4, "two\nlines")],
        RECORD_SCHEMA,
    )
    assert exporting.export_table_sorted(typed_df, "number", "text", tmp_path) == (2, 3)
    assert stored_lines(tmp_path) == ["1. ", "2.  b "]

    counts_by_source = exporting.merge_mixed_sources(
        {"typed": typed_df, "text": create_lines_df(spark, {1: ["7. a", None]})},
        tmp_path,
    )
    assert counts_by_source == {"typed": (2, 3), "text": (1, 1)} and stored_lines(
        tmp_path
    ) == ["1. ", "7. a", "2. b"]
    assert json.loads((tmp_path / exporting.REPORT).read_text())["text"] == {
        "kept": 1,
        "dropped": 1,
    }
    assert exporting.export_table_sorted(
        typed_df.limit(0), "number", "text", tmp_path
    ) == (0, 0)


def test_export_drops_invalid_rows_before_shuffle(spark, tmp_path):
    mostly_null_df = spark.range(5000).selectExpr(
        "id", "IF(id % 50 = 0, 'kept', NULL) AS name"
    )
    with rows_shuffled(spark) as shuffle_counts:
        assert exporting.export_table_sorted(
            mostly_null_df, "id", "name", tmp_path
        ) == (100, 4900)
    assert max(shuffle_counts) == 100


def test_ledgers_record_rejected_and_empty_jobs(spark, tmp_path):
    requests = [
        (1, "2", "file1", "same", None, None, "1", "1"),
        (2, "2", "file2", "same", None, None, "1", "1"),
        (3, "2", "file3", "same", None, None, "1", "1"),
        (4, "1", None, "same", "3", "2", None, None),
        (5, "1", None, "same", "0", "2", None, None),
    ]
    settings_df = create_df(spark, requests, SCHEMAS["job_settings"])
    files_df = create_files_df(spark, {1: day(1), 2: day(1)})
    lines_df = create_lines_df(spark, {1: ["2. b", "1. a"], 2: ["junk"]})
    requested.run_sort_jobs(settings_df, files_df, lines_df, tmp_path / "sorts")
    requested.run_generate_jobs(settings_df, tmp_path / "generations")
    sort_ledger_df, generate_ledger_df = (
        requested.read_ledger(spark, tmp_path / job_type)
        for job_type in ("sorts", "generations")
    )
    assert sorted(collect_tuples(sort_ledger_df.drop("output_path"))) == [
        (1, "done", 2),
        (2, "done", 0),
        (3, "input_missing", None),
    ]
    assert sorted(collect_tuples(generate_ledger_df.drop("output_path"))) == [
        (4, "done", 3),
        (5, "bad_total_lines", None),
    ]
    assert stored_lines(tmp_path / "sorts/job_id=1") == ["1. a", "2. b"]


def test_reloading_file_replaces_only_its_rows(spark, tmp_path):
    def load(lines_by_file, landing_times):
        loading.load_records_table(
            create_lines_df(spark, lines_by_file),
            create_files_df(spark, landing_times),
            tmp_path / "table",
        )
        table_df = loading.read_records_table(spark, tmp_path / "table")
        return sorted(collect_tuples(table_df.select("landed_day", "file_id", "text")))

    initial_files = {
        1: ["1. a"],
        2: ["2. b", "2. c"],
        3: ["3. d"],
        4: ["4. e"],
        5: ["5. f"],
    }
    load(initial_files, {1: day(1), 2: day(2), 3: day(2), 4: day(4)})
    unchanged_files = list((tmp_path / "table/landed_day=2025-03-01").iterdir())
    assert load(
        {2: ["2. new"], 4: ["junk"], 5: ["5. f"]}, {2: day(2), 4: day(4), 5: day(5)}
    ) == [
        ("2025-03-01", 1, "a"),
        ("2025-03-02", 2, "new"),
        ("2025-03-02", 3, "d"),
        ("2025-03-05", 5, "f"),
    ]
    assert list((tmp_path / "table/landed_day=2025-03-01").iterdir()) == unchanged_files


def test_load_writes_one_file_per_small_partition_and_skips_unaffected_partitions(
    spark, tmp_path
):
    files_df = create_files_df(spark, {1: day(1), 2: day(2)})
    lines_df = spark.range(1000).selectExpr(
        "id % 2 + 1 AS file_id", "id AS line_no", "'1. a' AS value"
    )
    loading.load_records_table(lines_df, files_df, tmp_path / "table")
    (unaffected_file,) = (tmp_path / "table/landed_day=2025-03-01").iterdir()
    # Corrupt the file so the load fails if it reads this partition.
    unaffected_file.write_text("not Parquet")
    loading.load_records_table(
        lines_df.filter("file_id = 2"),
        files_df.filter("file_id = 2"),
        tmp_path / "table",
    )


def test_withdrawing_file_removes_only_its_records_and_is_idempotent(spark, tmp_path):
    dataset = SortedDataset(spark, tmp_path)
    lines_by_file = {1: ["1. a", "1. a", "2. b"], 2: ["+1.a", "3. c", "junk"]}
    dataset.merge(create_lines_df(spark, lines_by_file))
    with pytest.raises(ValueError, match="'9. never merged'"):
        dataset.withdraw(create_lines_df(spark, {2: ["9. never merged"]}))

    withdrawal_df = create_lines_df(spark, {2: lines_by_file[2], 7: ["2. b"]})
    assert dataset.withdraw(withdrawal_df) and not dataset.withdraw(withdrawal_df)
    assert not dataset.merge(create_lines_df(spark, lines_by_file))
    assert stored_lines(dataset.text()) == lines_by_file[1] and collect_tuples(
        dataset.withdrawn_files()
    ) == [(2,)]
    assert (
        dataset.withdraw(create_lines_df(spark, lines_by_file))
        and collect_tuples(dataset.read()) == []
    )


def test_merge_is_idempotent_and_uncommitted_versions_are_ignored(spark, tmp_path):
    assert SortedDataset(spark, tmp_path).merge(
        create_lines_df(spark, {1: ["2. b"], 2: ["junk"]})
    )
    write_file(
        tmp_path / "version=0000000001/lines/part-00000-half-written.txt",
        ["0. left by a crash"],
    )
    dataset = SortedDataset(spark, tmp_path)
    assert stored_lines(dataset.text()) == ["2. b"]

    incoming_df = create_lines_df(
        spark, {1: ["9. changed since it was merged"], 3: ["2. b", "1. a"]}
    )
    assert dataset.merge(incoming_df) and not dataset.merge(incoming_df)
    assert sorted(collect_tuples(dataset.read())) == [
        (1, "1. a", True),
        (2, "2. b", False),
        (3, "2. b", True),
    ]
    assert sorted(collect_tuples(dataset.merged_files())) == [(1,), (2,), (3,)]


def test_late_put_does_not_undo_delete_and_edits_are_idempotent(spark, tmp_path):
    table = LineTable(spark, tmp_path)
    table.create(create_lines_df(spark, {1: ["1. deleted", "2. untouched"]}))
    initial_edits = [
        (1, 1, 1, "delete", None, day(5)),
        (2, 1, 3, "put", "3. added", day(1)),
        (3, 1, 2, "drop", None, day(1)),
    ]
    for edits in (
        initial_edits,
        [(4, 1, 1, "put", "1. too late", day(4))],
        initial_edits,
    ):
        table.apply(create_df(spark, edits, SCHEMAS["line_edits"]))
    assert sorted(collect_tuples(table.lines())) == [
        (1, 2, "2. untouched", None),
        (1, 3, "3. added", 2),
    ]
    assert collect_tuples(table.set_aside().select("edit_id")) == [(3,)]
    table.refresh_sorted()
    assert stored_lines(table.sorted_output()) == ["3. added", "2. untouched"]
    with pytest.raises(FileExistsError):
        table.create(create_lines_df(spark, {1: ["1. a"]}))


def test_changes_are_compacted_into_snapshots_and_cleanup_removes_only_owned_folders(
    spark, tmp_path
):
    schema = "key BIGINT, step BIGINT"

    def open_table():
        return KeyedTable(
            spark,
            tmp_path,
            schema,
            ["key"],
            keep_latest_per_key(["key"], ["step"]),
            max_changes=2,
        )

    open_table().upsert(create_df(spark, [(9, 0)], schema), 0)
    table = open_table()
    for step in [1, 2, 3, 4, 4, 5]:
        table.upsert(create_df(spark, [(0, step), (step, step)], schema), step)
    assert sorted(collect_tuples(table.read())) == [
        (0, 5),
        *((step, step) for step in range(1, 6)),
        (9, 0),
    ]
    assert sorted(collect_tuples(table.read(before=5)))[0] == (0, 4)
    assert sorted(int(path.name[-2:]) for path in (tmp_path / "changes").iterdir()) == [
        0,
        2,
        3,
        4,
        5,
    ]


def test_compaction_resumes_from_persisted_files(spark, tmp_path):
    runs = [(1, run_no, 1, f"{-run_no}. a") for run_no in range(5)] + [
        (2, 0, 1, "1. b")
    ]
    lines_df = create_df(spark, runs, SCHEMAS["run_lines"])
    assert not Compaction(spark, tmp_path, fan_in=2).run(lines_df, stop_after=1)
    assert not (tmp_path / "merged").exists()
    resumed = Compaction(spark, tmp_path, fan_in=2)
    assert resumed.run(lines_df.limit(0))
    assert stored_lines(tmp_path / "merged/merge_id=1") == [
        f"{number}. a" for number in range(-4, 1)
    ]
    assert stored_lines(tmp_path / "merged/merge_id=2") == ["1. b"]
    assert max(collect_tuples(resumed.manifest().filter("merge_id = 1"))) == (
        1,
        3,
        0,
        2,
        5,
        "-4. a",
        "0. a",
    )


def test_duplicate_file_detection_handles_hash_collisions(spark, monkeypatch):
    original_hash = comparison._record_hash
    monkeypatch.setattr(
        comparison,
        "_record_hash",
        lambda seed: "0" if seed < 2 else original_hash(seed),
    )
    files = {1: "aab", 2: "aba", 3: "abb"}
    rows = [(file_id, 0, text) for file_id in files for text in files[file_id]]
    records_df = create_df(spark, rows, f"file_id BIGINT, {RECORD_SCHEMA}")
    assert sorted(collect_tuples(comparison.find_duplicate_files(records_df))) == [
        (1, 1, 2, 3),
        (2, 1, 2, 3),
    ]
