"""Pre-flight validation of job settings and input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import (
    comparison,
    descents,
    quality,
    settings,
    sortedness,
    uploads,
)
from linemill.plans import duck
from linemill.plans.inputs import read_raw_records, read_run_records
from linemill.sources.tables import table


def validate_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each requested job, or ``ok``."""
    return settings.validate_job_settings(
        table(spark, data_dir, "job_settings"), table(spark, data_dir, "input_files")
    )


JOB_STATUS_SQL = f"""
    SELECT job_id, CASE choice
        WHEN '1' THEN CASE
            WHEN total IS NULL OR shards IS NULL THEN 'not_a_number'
            WHEN total < 1 THEN 'bad_total_lines'
            WHEN {duck.is_blank("output_path")} THEN 'no_output'
            WHEN shards < 1 THEN 'bad_chunk_count'
            ELSE 'ok' END
        WHEN '2' THEN CASE
            WHEN chunk_size IS NULL OR chunk_size < 1 THEN 'bad_chunk_size'
            WHEN {duck.is_blank("output_path")} THEN 'no_output'
            WHEN {duck.is_blank("input_path")} THEN 'no_input'
            WHEN sorters IS NULL OR sorters < 1 THEN 'bad_sorters'
            WHEN input_path NOT IN (SELECT path FROM input_files) THEN 'input_missing'
            ELSE 'ok' END
        ELSE 'bad_choice' END AS status
    FROM (
        SELECT *, {duck.parse_integer("total_lines")} AS total, {duck.parse_integer("chunk_count", "INT")} AS shards,
            {duck.parse_integer("max_chunk_size_bytes")} AS chunk_size,
            {duck.parse_integer("max_parallel_sorters", "INT")} AS sorters
        FROM job_settings)"""


def check_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run is sorted and report its first out-of-order line, if any."""
    return descents.check_sorted(
        table(spark, data_dir, "run_lines"), ["merge_id", "run_no"]
    )


RUN_ORDER_SQL = f"""
    WITH descents AS (
        SELECT merge_id, run_no, line_no, line_no AS descent FROM {duck.RUN_RECORDS}
        QUALIFY {duck.SORT_KEY} < lag({duck.SORT_KEY}) OVER (PARTITION BY merge_id, run_no ORDER BY line_no))
    SELECT merge_id, run_no, count(*) AS line_count, count(*) - count(number) AS malformed_count,
        count(descent) AS descent_count, min(descent) AS first_descent, count(descent) = 0 AS is_sorted
    FROM {duck.parse_lines("run_lines")} LEFT JOIN descents USING (merge_id, run_no, line_no)
    GROUP BY merge_id, run_no"""


def presortedness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the presortedness of each input file to identify files that can be merged without sorting."""
    return sortedness.presortedness_report(read_raw_records(spark, data_dir))


FILE_DISORDER_SQL = f"""
    WITH marked AS (
        SELECT file_id, line_no, coalesce({duck.SORT_KEY} < lag({duck.SORT_KEY}) OVER in_file, true) AS opens,
            abs(row_number() OVER in_file
                - row_number() OVER (PARTITION BY file_id ORDER BY {duck.SORT_ORDER}, line_no)) AS shift
        FROM {duck.RAW_RECORDS} WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)),
    stretches AS (
        SELECT file_id, count(*) AS records, count(*) FILTER (shift > 0) AS moved, max(shift) AS shift
        FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS stretch FROM marked)
        GROUP BY file_id, stretch)
    SELECT file_id, sum(records)::BIGINT AS record_count, count(*) AS stretch_count, max(records) AS longest_stretch,
        sum(moved)::BIGINT AS moved_count, max(shift) AS max_shift
    FROM stretches GROUP BY file_id"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each input file a sort would keep, drop and rewrite."""
    return quality.file_quality_report(
        table(spark, data_dir, "raw_lines"), table(spark, data_dir, "input_files")
    )


FILE_QUALITY_SQL = f"""
    SELECT file_id, path, count(line_no) AS line_count, count(line_no) - count(number) AS malformed_count,
        count(*) FILTER (value != {duck.LINE}) AS rewritten_count, count(DISTINCT text) AS text_count,
        coalesce(max(strlen(value)), 0) AS max_line_bytes, malformed_count / nullif(line_count, 0) AS malformed_share
    FROM input_files FULL JOIN {duck.parse_lines("raw_lines")} USING (file_id) GROUP BY file_id, path"""


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw files for byte-order marks, mixed line endings, invalid UTF-8 or a missing trailing newline."""
    return quality.encoding_report(table(spark, data_dir, "file_blobs"))


FILE_ENCODINGS_SQL = f"""
    SELECT blob_id, octet_length(content) AS byte_count, starts_with(digits, 'EFBBBF') AS has_bom,
        len([1 FOR unit IN units IF unit = '0D0A']) AS crlf_count,
        len([1 FOR unit IN units IF unit = '0A']) AS lf_count,
        len([1 FOR unit IN units IF unit = '0D']) AS cr_count,
        digits NOT IN ('', 'EFBBBF') AND right(digits, 2) NOT IN ('0D', '0A') AS unterminated,
        crlf_count + lf_count + cr_count + unterminated::BIGINT AS line_count,
        regexp_full_match(digits, '(?:{duck.UTF8_CHARACTER})*') AS valid_utf8
    FROM (SELECT *, hex(content) AS digits, regexp_extract_all(hex(content), '0D0A|..') AS units FROM file_blobs)"""


def uniformity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each file's numbers and texts against the uniform distribution expected of generated data."""
    return quality.uniformity_report(read_raw_records(spark, data_dir))


FILE_UNIFORMITY_SQL = f"""
    WITH kept AS MATERIALIZED {duck.RAW_RECORDS},
    texts AS (
        SELECT file_id, count(*) AS seen, avg(count(*)) OVER (PARTITION BY file_id) AS expected
        FROM kept GROUP BY file_id, text),
    ninths AS (
        SELECT file_id, count(*) AS seen, sum(count(*)) OVER (PARTITION BY file_id) / 9 AS expected
        FROM kept WHERE number BETWEEN 1 AND 999999999 GROUP BY file_id, (number - 1) // 111111111)
    SELECT file_id, record_count, text_count, record_count - coalesce(inside, 0) AS outside_count,
        text_chi2, number_chi2
    FROM (
        SELECT file_id, sum(seen)::BIGINT AS record_count, count(*) AS text_count,
            sum((seen - expected) ^ 2 / expected) AS text_chi2
        FROM texts GROUP BY file_id)
    LEFT JOIN (
        SELECT file_id, sum(seen)::BIGINT AS inside,
            sum((seen - expected) ^ 2 / expected) + (9 - count(*)) * max(expected) AS number_chi2
        FROM ninths GROUP BY file_id) USING (file_id)"""


def diff_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose counts differ between the input files and the runs."""
    diff_df = comparison.diff_datasets(
        read_raw_records(spark, data_dir), read_run_records(spark, data_dir)
    )
    return diff_df.withColumnsRenamed(
        {"left_count": "raw_count", "right_count": "run_count"}
    )


DIFFERING_RECORDS_SQL = f"""
    SELECT number, text, coalesce(in_raw, 0) AS raw_count, coalesce(in_runs, 0) AS run_count
    FROM (SELECT number, text, count(*) AS in_raw FROM {duck.RAW_RECORDS} GROUP BY number, text)
    FULL JOIN (SELECT number, text, count(*) AS in_runs FROM {duck.RUN_RECORDS} GROUP BY number, text)
        USING (number, text)
    WHERE in_raw IS DISTINCT FROM in_runs"""


def find_equal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files that would sort to the same output, to avoid merging duplicate uploads."""
    return comparison.find_duplicate_files(read_raw_records(spark, data_dir))


DUPLICATE_FILES_SQL = f"""
    SELECT file_id, min(file_id) OVER same AS first_file_id, count(*) OVER same AS group_size, record_count
    FROM (
        SELECT file_id, count(*) AS record_count, string_agg({duck.LINE}, chr(10) ORDER BY text, number) AS body
        FROM {duck.RAW_RECORDS} GROUP BY file_id)
    WINDOW same AS (PARTITION BY body) QUALIFY group_size > 1"""


def missing_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all missing line ranges per upload, so the sender can resend only those in a single batch."""
    return uploads.find_missing_line_ranges(table(spark, data_dir, "line_feed"))


MISSING_RANGES_SQL = """
    WITH arrived AS (SELECT upload_id, line_no FROM line_feed UNION SELECT upload_id, 0 FROM line_feed),
    gaps AS (
        SELECT upload_id, line_no + 1 AS first_line,
            lead(line_no) OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS last_line
        FROM arrived QUALIFY last_line > line_no)
    SELECT * FROM gaps g
    WHERE NOT EXISTS (FROM line_feed f WHERE f.upload_id = g.upload_id AND f.is_last AND f.line_no < g.first_line)"""
