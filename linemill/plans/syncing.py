"""Keep sorted outputs and their replicas in sync with corrections to the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.clock import utc_day
from linemill.jobs import patch, sync
from linemill.jobs.concat import concat_to_file
from linemill.jobs.edits import LineTable
from linemill.jobs.sort import write_sorted
from linemill.operators.joins import skew_aware_join
from linemill.operators.records import valid_records
from linemill.plans import duck
from linemill.plans.inputs import read_raw_records
from linemill.plans.merging import NEW_SINCE, WITHDRAWN_DAY
from linemill.plans.staging import as_named_files
from linemill.sources.tables import table
from linemill.sources.workspace import make_temp_path, scratch_folder


def _load_edited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    line_table = LineTable(spark, make_temp_path(spark, "edited_lines"))
    line_table.create(table(spark, data_dir, "raw_lines"))
    line_table.apply(table(spark, data_dir, "line_edits"))
    return line_table.lines()


def sync_sorted_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each initial file, then sync the output folder to reflect new files, line edits and a withdrawn day."""
    output_path = make_temp_path(spark, "sync_sorted_folder")
    files_df = table(spark, data_dir, "input_files")

    def run_sync(lines: DataFrame, exclude_condition: str) -> DataFrame:
        included_df = skew_aware_join(
            lines, files_df.filter(exclude_condition), ["file_id"], "anti"
        )
        with as_named_files(
            included_df.selectExpr("string(file_id) AS name", "line_no", "value")
        ) as folder:
            return sync.sync_sorted_folder(spark, folder, output_path)

    run_sync(
        table(spark, data_dir, "raw_lines"), f"landed_at >= TIMESTAMP '{NEW_SINCE}'"
    )
    report_df = run_sync(
        _load_edited_lines(spark, data_dir),
        f"{utc_day('landed_at')} = '{WITHDRAWN_DAY}'",
    )
    return report_df.selectExpr("bigint(file) AS file_id", "* EXCEPT (file)")


SYNCED_FILES_SQL = f"""
    WITH early AS (
        FROM raw_lines ANTI JOIN (FROM input_files WHERE landed_at >= TIMESTAMPTZ '{NEW_SINCE}') USING (file_id)),
    late AS MATERIALIZED (
        FROM {duck.EDITED_LINES}
        ANTI JOIN (FROM input_files WHERE {duck.LANDED_DAY} = '{WITHDRAWN_DAY}') USING (file_id)),
    measures AS (
        SELECT file_id, count(*) AS line_count, sum(line_no::HUGEINT * {duck.crc32("value")}) AS checksum
        FROM ({duck.sorted_lines(duck.parse_valid_records("late"), "file_id")}) GROUP BY file_id)
    SELECT file_id,
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old = new THEN 'unchanged' ELSE 'changed' END AS finding,
        CASE WHEN new IS NOT NULL THEN coalesce(line_count, 0) END AS line_count,
        CASE WHEN new IS NOT NULL THEN coalesce(checksum, 0)::DECIMAL(38, 0) END AS checksum
    FROM (SELECT file_id, list(coalesce(value, '') ORDER BY line_no) AS old FROM early GROUP BY file_id)
    FULL JOIN (SELECT file_id, list(coalesce(value, '') ORDER BY line_no) AS new FROM late GROUP BY file_id)
    USING (file_id) LEFT JOIN measures USING (file_id)"""


def patch_sorted_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the input before and after edits, diff the two versions, and apply the patch to a copy of the old one."""
    patch_path = make_temp_path(spark, "patch_sorted_copy")
    with scratch_folder(spark, "versions") as folder:
        write_sorted(read_raw_records(spark, data_dir), folder / "old")
        write_sorted(valid_records(_load_edited_lines(spark, data_dir)), folder / "new")
        concat_to_file(spark, [folder / "old"], folder / "copy")
        patch.make_patch(spark, folder / "old", folder / "new", patch_path)
        patch.apply_patch(spark, patch_path, folder / "copy")
    return patch.read_patch(spark, patch_path)


PATCHED_LINES_SQL = f"""
    WITH copies AS (
        SELECT *, row_number() OVER (PARTITION BY action, value ORDER BY line_no) AS copy_no FROM (
            SELECT 'remove' AS action, * FROM ({duck.sorted_lines(duck.RAW_RECORDS)})
            UNION ALL SELECT 'add', * FROM ({duck.sorted_lines(duck.parse_valid_records(duck.EDITED_LINES))})))
    SELECT action, line_no, value FROM copies QUALIFY count(*) OVER (PARTITION BY value, copy_no) = 1"""
