"""Queries that merge sorted runs and incrementally update sorted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.functions.clock import utc_day
from linemill.jobs import exporting
from linemill.jobs.compaction import Compaction
from linemill.jobs.edits import LineTable
from linemill.jobs.incremental import SortedDataset
from linemill.jobs.sort import merge_each_folder
from linemill.operators import sortedness
from linemill.operators.joins import skew_aware_join
from linemill.plans import duck
from linemill.plans.inputs import read_run_records
from linemill.plans.staging import as_named_files
from linemill.sources.tables import table
from linemill.sources.text import read_output
from linemill.sources.workspace import make_temp_path

NEW_SINCE = "2025-03-12 00:00:00+00:00"
WITHDRAWN_DAY = "2025-03-03"


def merge_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each set of run files into one sorted text file, keeping duplicates."""
    output_path = make_temp_path(spark, "merge_sorted")
    runs = table(spark, data_dir, "run_lines").selectExpr(
        "*", "concat(merge_id, '/run', run_no) AS name"
    )
    with as_named_files(runs, joint=".") as staging_dir:
        merge_each_folder(spark, staging_dir, output_path)
    return read_output(spark, output_path, {"merge_id": "BIGINT"})


MERGED_RUNS_SQL = duck.sorted_lines(duck.RUN_RECORDS, "merge_id")


def merge_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the unsorted files, the runs and the typed table into one sorted text dataset."""
    output_path = make_temp_path(spark, "merge_mixed_sources")
    table_names = ("raw_lines", "run_lines", "typed_records")
    exporting.merge_mixed_sources(
        {name: table(spark, data_dir, name) for name in table_names}, output_path
    )
    return read_output(spark, output_path)


MERGED_SOURCES_SQL = duck.sorted_lines(
    duck.parse_valid_records(
        rf"""(
        SELECT value FROM raw_lines UNION ALL SELECT value FROM run_lines
        UNION ALL SELECT {duck.LINE} FROM typed_records WHERE NOT regexp_matches(text, '[\r\n]'))"""
    )
)


def merge_new_files(
    spark: SparkSession, data_dir: str, new_since: str = NEW_SINCE
) -> DataFrame:
    """Sort files that landed before ``new_since`` into a dataset, then rerun on all files to merge only new ones."""
    dataset = SortedDataset(spark, make_temp_path(spark, "merge_new_files"))
    lines = table(spark, data_dir, "raw_lines")
    new_files = table(spark, data_dir, "input_files").filter(
        f"landed_at >= TIMESTAMP '{new_since}'"
    )
    dataset.merge(skew_aware_join(lines, new_files, ["file_id"], "anti"))
    dataset.merge(lines)
    return dataset.read()


OLD_AND_NEW_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY {duck.SORT_ORDER}, is_new) AS line_no, {duck.LINE} AS value, is_new
    FROM (
        SELECT number, text, coalesce(landed_at >= TIMESTAMPTZ '{NEW_SINCE}', false) AS is_new
        FROM {duck.RAW_RECORDS} LEFT JOIN input_files USING (file_id))"""


def withdraw_files(
    spark: SparkSession, data_dir: str, landed_on: str = WITHDRAWN_DAY
) -> DataFrame:
    """Sort all files into a dataset, then delete the records from files that landed on the given UTC day."""
    dataset = SortedDataset(spark, make_temp_path(spark, "withdraw_files"))
    lines = table(spark, data_dir, "raw_lines")
    files_to_remove = table(spark, data_dir, "input_files").filter(
        expr(utc_day("landed_at")) == landed_on
    )
    dataset.merge(lines)
    dataset.withdraw(skew_aware_join(lines, files_to_remove, ["file_id"], "semi"))
    return read_output(spark, dataset.text())


REMAINING_LINES_SQL = duck.sorted_lines(
    f"""(
    FROM {duck.RAW_RECORDS}
    ANTI JOIN (FROM input_files WHERE {duck.LANDED_DAY} = '{WITHDRAWN_DAY}') USING (file_id))"""
)


def upsert_line_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the input lines, apply upserts and deletes, and publish the result as sorted text."""
    line_table = LineTable(spark, make_temp_path(spark, "upsert_line_edits"))
    line_table.create(table(spark, data_dir, "raw_lines"))
    line_table.apply(table(spark, data_dir, "line_edits"))
    return read_output(spark, line_table.refresh_sorted())


SORTED_EDITED_LINES_SQL = duck.sorted_lines(duck.parse_valid_records(duck.EDITED_LINES))


def compact_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each merge's runs with a fan-in of eight, stopping and resuming once, and list every file written."""
    output_path = make_temp_path(spark, "compact_runs")
    lines = table(spark, data_dir, "run_lines")
    Compaction(spark, output_path).run(lines, stop_after=1)
    resumed_job = Compaction(spark, output_path)
    resumed_job.run(lines)
    return resumed_job.manifest()


COMPACTED_FILES_SQL = f"""
    WITH RECURSIVE placed AS (
        SELECT merge_id, run_no, 1::BIGINT AS round_no,
            row_number() OVER (PARTITION BY merge_id ORDER BY run_no) - 1 AS input_no,
            count(*) OVER (PARTITION BY merge_id) - 1 AS last_input
        FROM (SELECT DISTINCT merge_id, run_no FROM run_lines)
        UNION ALL
        SELECT merge_id, run_no, round_no + 1, input_no // 8, last_input // 8 FROM placed WHERE last_input >= 8)
    SELECT merge_id, round_no, input_no // 8 AS file_no, count(DISTINCT input_no) AS input_count,
        count(number) AS record_count,
        first({duck.LINE} ORDER BY {duck.SORT_ORDER}) FILTER (number IS NOT NULL) AS least_line,
        last({duck.LINE} ORDER BY {duck.SORT_ORDER}) FILTER (number IS NOT NULL) AS greatest_line
    FROM placed LEFT JOIN {duck.RUN_RECORDS} USING (merge_id, run_no)
    GROUP BY merge_id, round_no, file_no"""


def run_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each merge's runs by overlapping key ranges to show which need merging and which can be concatenated."""
    return sortedness.group_overlapping_runs(read_run_records(spark, data_dir))


OVERLAPPING_RUNS_SQL = f"""
    WITH runs AS (
        SELECT merge_id, run_no, min({duck.SORT_KEY}) AS low, max({duck.SORT_KEY}) AS high, count(*) AS records
        FROM {duck.RUN_RECORDS} GROUP BY merge_id, run_no),
    openings AS (
        SELECT DISTINCT merge_id, low FROM runs r
        WHERE NOT EXISTS (FROM runs o WHERE o.merge_id = r.merge_id AND o.low < r.low AND o.high >= r.low)),
    grouped AS (
        SELECT *, (SELECT count(*) FROM openings o WHERE o.merge_id = r.merge_id AND o.low <= r.low) AS group_no
        FROM runs r)
    SELECT merge_id, run_no, group_no, count(*) OVER same AS group_runs,
        (sum(records) OVER same)::BIGINT AS group_records
    FROM grouped WINDOW same AS (PARTITION BY merge_id, group_no)"""
