"""Queries that read, parse, clean and write lines without sorting their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.functions.clock import utc_day
from linemill.jobs import cleaning, concat, loading, splitting
from linemill.operators import records
from linemill.operators.joins import skew_aware_join
from linemill.operators.sorting import sort_rows
from linemill.plans import duck
from linemill.plans.staging import BLOB_ID, BLOB_NAME, as_files
from linemill.sources import text
from linemill.sources.blobs import write_blobs
from linemill.sources.parquet import read_table
from linemill.sources.tables import table
from linemill.sources.workspace import make_temp_path


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw files into numbered lines, handling mixed line endings, byte-order marks and invalid bytes."""
    staging_dir = make_temp_path(spark, "scan_lines")
    write_blobs(
        table(spark, data_dir, "file_blobs").selectExpr(
            f"{BLOB_NAME} AS name", "content"
        ),
        staging_dir,
    )
    return (
        text.TextFolder(spark, staging_dir)
        .numbered_lines()
        .selectExpr(BLOB_ID, "line_no", "value")
    )


FILE_LINES_SQL = f"SELECT * FROM {duck.BLOB_LINES}"


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input line into a number and text, flagging malformed lines."""
    return records.parse_records(table(spark, data_dir, "raw_lines"))


PARSED_LINES_SQL = f"SELECT file_id, line_no, number IS NOT NULL AS ok, number, text FROM {duck.parse_lines('raw_lines')}"


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs' valid lines as typed records, preserving their original line numbers."""
    return records.drop_malformed(
        records.parse_records(table(spark, data_dir, "run_lines"))
    )


VALID_RUN_LINES_SQL = (
    f"SELECT merge_id, run_no, line_no, number, text FROM {duck.RUN_RECORDS}"
)


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the typed table's records as text lines."""
    return records.format_records(table(spark, data_dir, "typed_records"))


FORMATTED_RECORDS_SQL = f"SELECT shard_id, {duck.LINE} AS value FROM typed_records"


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the runs' lines in order with CRLF line endings and read them back unchanged."""
    output_path = make_temp_path(spark, "write_lines")
    lines = table(spark, data_dir, "run_lines").filter("value IS NOT NULL")
    text.write_lines(
        sort_rows(lines, ["merge_id", "run_no", "line_no"]),
        output_path,
        line_sep="\r\n",
    )
    return text.read_output(spark, output_path, line_sep="\r\n")


WRITTEN_LINES_SQL = """
    SELECT row_number() OVER (ORDER BY merge_id, run_no, line_no) AS line_no, value
    FROM run_lines WHERE value IS NOT NULL"""


def concat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each list of files. A list that references a missing file yields one row with line number 0."""
    output_path = make_temp_path(spark, "concat_files")
    file_lists = table(spark, data_dir, "concat_lists").selectExpr(
        "list_id", "list_pos", f"{BLOB_NAME} AS file"
    )
    with as_files(table(spark, data_dir, "file_blobs")) as staging_dir:
        concat.concat_lists(file_lists, staging_dir, output_path)
    return concat.read_concatenated(spark, output_path).selectExpr(
        "list_id", "line_no", BLOB_ID, "value"
    )


CONCATENATED_LISTS_SQL = f"""
    WITH failed AS (
        SELECT list_id, arg_min(blob_id, list_pos) AS blob_id
        FROM concat_lists ANTI JOIN file_blobs USING (blob_id) GROUP BY list_id)
    SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY list_pos, line_no) AS line_no, blob_id, value
    FROM (SELECT * FROM concat_lists ANTI JOIN failed USING (list_id)) JOIN {duck.BLOB_LINES} USING (blob_id)
    UNION ALL
    SELECT list_id, 0, blob_id, NULL FROM failed"""


def normalize_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each file's malformed lines and write the rest in canonical form, preserving order."""
    return cleaning.normalize_files(
        table(spark, data_dir, "raw_lines"), make_temp_path(spark, "normalize_files")
    )


NORMALIZED_LINES_SQL = f"""
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY r.line_no) AS line_no,
        r.line_no AS source_line_no, {duck.LINE} AS value, r.value != {duck.LINE} AS changed
    FROM {duck.RAW_RECORDS} r"""


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that a sort would drop, with its source position and rejection reason."""
    output_path = make_temp_path(spark, "quarantine_malformed")
    cleaning.quarantine_malformed(
        table(spark, data_dir, "raw_lines"),
        f"{output_path}/clean",
        f"{output_path}/quarantine",
    )
    return read_table(spark, f"{output_path}/quarantine", cleaning.QUARANTINE_SCHEMA)


MALFORMED_LINES_SQL = f"""
    SELECT file_id, line_no, value, CASE
        WHEN {duck.is_blank("value")} THEN 'blank'
        WHEN NOT contains(value, '.') THEN 'no_dot'
        WHEN strpos(value, '.') = length(value) THEN 'ends_at_dot'
        WHEN NOT regexp_full_match(split_part(value, '.', 1), '{duck.INTEGER_PATTERN}') THEN 'bad_number'
        ELSE 'overflow' END AS reason
    FROM {duck.parse_lines("raw_lines")} WHERE number IS NULL"""


def load_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a table partitioned by landing day, reload the latest day, and summarise each day."""
    output_path = make_temp_path(spark, "load_records_table")
    lines = table(spark, data_dir, "raw_lines")
    files = table(spark, data_dir, "input_files")
    loading.load_records_table(lines, files, output_path)

    (latest_day,) = files.selectExpr(utc_day("max(landed_at)")).first()
    latest_files = files.filter(expr(utc_day("landed_at")) == latest_day)
    loading.load_records_table(
        skew_aware_join(lines, latest_files, ["file_id"], "semi"),
        latest_files,
        output_path,
    )

    agg_exprs = [
        "count(DISTINCT file_id) AS file_count",
        "count(*) AS record_count",
        "min(number) AS min_number",
        "max(number) AS max_number",
    ]
    return (
        loading.read_records_table(spark, output_path)
        .groupBy("landed_day")
        .agg(*map(expr, agg_exprs))
    )


LOADED_DAYS_SQL = f"""
    SELECT {duck.LANDED_DAY} AS landed_day, count(DISTINCT file_id) AS file_count, count(*) AS record_count,
        min(number) AS min_number, max(number) AS max_number
    FROM {duck.RAW_RECORDS} LEFT JOIN input_files USING (file_id) GROUP BY landed_day"""


def reshard_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition unevenly sized input files into eight balanced shards, preserving all lines and their order."""
    output_path = make_temp_path(spark, "reshard_file")
    splitting.reshard_lines(
        table(spark, data_dir, "raw_lines"), ["file_id", "line_no"], output_path
    )
    return text.read_output(spark, output_path, {"shard": "BIGINT"}, line_sep="\n")


RESHARDED_LINES_SQL = """
    SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY file_id, line_no) AS line_no,
        coalesce(value, '') AS value
    FROM (SELECT *, ntile(8) OVER (ORDER BY file_id, line_no) - 1 AS shard FROM raw_lines)"""
