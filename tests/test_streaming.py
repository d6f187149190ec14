"""Tests for streaming jobs with out-of-order rows, duplicates, and crashes between writing and committing a batch."""

from __future__ import annotations

import os
import random
import re

import pytest
from linemill.session import temporary_settings
from linemill.sources.filesystem import Location
from linemill.sources.tables import SCHEMAS
from linemill.streaming.feed import ArrivalTracker
from linemill.streaming.folder import FolderSorter
from linemill.streaming.inbox import watch_table, watch_text
from linemill.streaming.order import OrderMonitor
from linemill.streaming.uploads import UploadSorter
from tests.awkward import write_rows
from tests.model import (
    list_part_files,
    plans_run,
    rows_shuffled,
    sorted_lines,
    stored_lines,
    read_table_rows,
    collect_tuples,
    write_file,
)


def delete_last_commit(job_folder) -> None:
    commits_dir = job_folder / "checkpoint/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def ingest_file(spark, job_class, folder, table_name, rows):
    """Write the rows to a new inbox file and run a new job instance until the file is processed."""
    inbox = folder / "inbox"
    inbox.mkdir(exist_ok=True)
    write_rows(
        inbox / f"{len(list(inbox.iterdir()))}.parquet", rows, SCHEMAS[table_name]
    )
    job = job_class(spark, folder / "job")
    job.start(watch_table(spark, inbox, SCHEMAS[table_name])).awaitTermination()
    return job


def run_with_simulated_crash(
    spark, job_class, folder, tables_dir, table_name="line_feed"
):
    rows = [tuple(row.values()) for row in read_table_rows(tables_dir, table_name)]
    random.Random(1).shuffle(rows)
    ingest_file(spark, job_class, folder, table_name, rows[: len(rows) * 2 // 3])
    delete_last_commit(folder / "job")
    return ingest_file(spark, job_class, folder, table_name, rows[len(rows) // 2 :])


def test_deduplicates_map_side_before_shuffle(spark, tmp_path):
    feed_df = spark.range(0, 90_000, 1, 2).selectExpr(
        "1L AS upload_id", "IF(id < 100, id + 1, 1) AS line_no"
    )
    tracker = ArrivalTracker(spark, Location(spark, tmp_path))
    with rows_shuffled(spark) as shuffle_counts:
        counts = [
            tracker.first_copies(feed_df, batch_id).count() for batch_id in (0, 0, 1)
        ]
    assert counts == [100, 100, 0] and max(shuffle_counts) < 200


def make_feed_row(upload_id, line_no, value, is_last=False):
    return upload_id, line_no, value, is_last, None, 0


def test_upload_is_published_exactly_once_on_completion(spark, tmp_path):
    first_batch = [
        make_feed_row(1, 2, "1. a", True),
        make_feed_row(1, 1, "2. b"),
        make_feed_row(2, 2, "3. c", True),
    ]
    job = ingest_file(spark, UploadSorter, tmp_path, "line_feed", first_batch)
    assert sorted(collect_tuples(job.sorted_lines())) == [
        (1, 1, "1. a"),
        (1, 2, "2. b"),
    ]
    published_parts = list_part_files(tmp_path / "job/sorted")
    ingest_file(
        spark,
        UploadSorter,
        tmp_path,
        "line_feed",
        [first_batch[0], make_feed_row(1, 3, "0. beyond the end", True)],
    )
    assert list_part_files(tmp_path / "job/sorted") == published_parts


def test_batch_reads_state_only_for_its_uploads(spark, tmp_path):
    job = UploadSorter(spark, tmp_path / "job")

    def ingest_batch(batch_id, rows):
        write_rows(tmp_path / f"inbox/{batch_id}.parquet", rows, SCHEMAS["line_feed"])
        job.start(
            watch_table(spark, tmp_path / "inbox", SCHEMAS["line_feed"])
        ).awaitTermination()

    (tmp_path / "inbox").mkdir()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        ingest_batch(0, [make_feed_row(0, 2, "1. early", True)])
        for upload_id in range(1, 5):
            ingest_batch(
                upload_id,
                [
                    make_feed_row(upload_id, 1, "1. whole", True),
                    make_feed_row(99, upload_id, "1. endless"),
                ],
            )
        with plans_run(spark) as plans:
            ingest_batch(5, [make_feed_row(0, 1, "2. late")])

    def get_scanned_versions(table_name):
        return set(
            map(int, re.findall(rf"job/{table_name}/version=(\d+)", "".join(plans)))
        )

    assert get_scanned_versions("arrivals/contents") == {0, 5} and get_scanned_versions(
        "piles"
    ) == {0, 10, 11}
    assert sorted(collect_tuples(job.sorted_lines()))[:3] == [
        (0, 1, "1. early"),
        (0, 2, "2. late"),
        (1, 1, "1. whole"),
    ]
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "job/piles")).select("value"))
        == [("1. endless",)] * 4
    )


def test_order_monitor_retains_only_lines_missing_a_neighbour_and_uses_no_python_udfs(
    spark, tmp_path
):
    rows = [
        make_feed_row(1, line_no, f"{line_no}. a")
        for line_no in range(1, 501)
        if line_no != 100
    ]
    with plans_run(spark) as plans:
        ingest_file(spark, OrderMonitor, tmp_path, "line_feed", rows)
    unmatched_df = spark.read.parquet(str(tmp_path / "job/halves/contents")).selectExpr(
        "coalesce(value, previous_value)"
    )
    assert sorted(collect_tuples(unmatched_df)) == [
        ("101. a",),
        ("500. a",),
        ("99. a",),
    ]
    assert spark.read.parquet(str(tmp_path / "job/arrivals/contents")).count() == 9
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_publishes_backlog_once_and_reuses_unchanged_parts(spark, tmp_path):
    job = FolderSorter(spark, tmp_path / "job", backlog_bytes=500, part_bytes=700)
    lines = []
    for name in "dbc":
        lines += [f"{number}. {name}" for number in range(200)]
        write_file(tmp_path / "inbox" / name, lines[-200:])
    job.catch_up(watch_text(spark, tmp_path / "inbox", batch_bytes=1))
    parts = set(map(str, job.sorted_parts()))
    assert len(parts) > 4 and len(list((tmp_path / "job/sorted").iterdir())) == 1

    for name, new_lines in {
        "ends": ["1. a", "1. z"],
        "middle": ["100. c"] * 300,
    }.items():
        lines += new_lines
        write_file(tmp_path / "inbox" / name, new_lines)
        job.catch_up(watch_text(spark, tmp_path / "inbox"))
    assert len(parts - set(map(str, job.sorted_parts()))) == 3
    assert sorted(collect_tuples(job.sorted_lines())) == list(
        enumerate(sorted_lines(lines), 1)
    )


def test_folder_sorter_ingests_each_file_exactly_once_regardless_of_age(
    spark, tmp_path
):
    def ingest_text_file(name, lines, modified_at):
        os.utime(
            write_file(tmp_path / "inbox" / name, lines), (modified_at, modified_at)
        )
        job = FolderSorter(spark, tmp_path / "job")
        job.start(watch_text(spark, tmp_path / "inbox")).awaitTermination()
        return [line for part in job.sorted_parts() for line in stored_lines(part)]

    assert ingest_text_file("recent", ["2. b", "junk"], 2e9) == ["2. b"]
    delete_last_commit(tmp_path / "job")
    assert ingest_text_file("ancient [1]", ["2. b", "1. a"], 1e3) == [
        "1. a",
        "2. b",
        "2. b",
    ]
