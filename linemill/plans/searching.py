"""Key and position lookups over sorted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.position_model import learn_positions, predict_positions
from linemill.operators import lookups, selection
from linemill.plans import duck
from linemill.plans.inputs import read_raw_records, typed_records
from linemill.sources.tables import table
from linemill.sources.workspace import make_temp_path


def _ranked_records_sql(source: str) -> str:
    rank_expr = f"row_number() OVER (ORDER BY {duck.SORT_ORDER})"
    return f"(SELECT number, text, {duck.SORT_KEY} AS key, {rank_expr} AS place FROM {source})"


def _read_lookups(
    spark: SparkSession, data_dir: str, kind: str, *required_cols: str
) -> DataFrame:
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    valid_lookups = table(spark, data_dir, "lookups").filter(
        f"lookup_kind = '{kind}' AND {not_null_filter}"
    )
    return valid_lookups.select("lookup_id", *required_cols)


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup key's position or insertion point in the sorted typed table, and the record there."""
    return lookups.lookup_records(
        typed_records(spark, data_dir),
        _read_lookups(spark, data_dir, "point", "number", "text"),
    )


KEY_LOOKUPS_SQL = f"""
    WITH ranked AS MATERIALIZED {_ranked_records_sql(duck.TYPED_RECORDS)},
    placed AS (
        SELECT lookup_id, 1 + (SELECT count(*) FROM ranked WHERE key < wanted) AS line_no,
            (SELECT count(*) FROM ranked WHERE key = wanted) AS match_count
        FROM (SELECT *, {duck.SORT_KEY} AS wanted FROM lookups)
        WHERE lookup_kind = 'point' AND number IS NOT NULL AND text IS NOT NULL)
    SELECT placed.*, number AS found_number, text AS found_text FROM placed LEFT JOIN ranked ON place = line_no"""


def lookup_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and first and last line numbers of each key range in the sorted typed table."""
    ranges = _read_lookups(
        spark, data_dir, "range", "number", "text", "end_number", "end_text"
    )
    return lookups.lookup_ranges(typed_records(spark, data_dir), ranges)


RANGE_LOOKUPS_SQL = f"""
    WITH ranges AS (
        SELECT lookup_id, {duck.SORT_KEY} AS low, struct_pack(t := {duck.utf16_sort_key("end_text")}, n := end_number) AS high
        FROM lookups
        WHERE lookup_kind = 'range' AND number IS NOT NULL AND text IS NOT NULL
            AND end_number IS NOT NULL AND end_text IS NOT NULL)
    SELECT lookup_id, count(place) AS record_count, min(place) AS first_line, max(place) AS last_line
    FROM ranges LEFT JOIN {_ranked_records_sql(duck.TYPED_RECORDS)} ON key >= low AND key <= high GROUP BY lookup_id"""


def lookup_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the range of rows in the sorted typed table whose text starts with each lookup prefix."""
    return lookups.lookup_prefixes(
        typed_records(spark, data_dir), _read_lookups(spark, data_dir, "prefix", "text")
    )


PREFIX_LOOKUPS_SQL = f"""
    SELECT lookup_id, count(place) AS record_count, count(DISTINCT r.text) AS text_count, min(place) AS first_line
    FROM (SELECT * FROM lookups WHERE lookup_kind = 'prefix' AND text IS NOT NULL) l
    LEFT JOIN {_ranked_records_sql(duck.TYPED_RECORDS)} r ON starts_with(r.text, l.text) GROUP BY lookup_id"""


def learned_position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small learned index on the typed table and predict each lookup key's position from the model alone."""
    model_path = make_temp_path(spark, "learned_position_index")
    learn_positions(typed_records(spark, data_dir), model_path)
    return predict_positions(
        _read_lookups(spark, data_dir, "point", "number", "text"), model_path
    )


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last 100 lines of the input in sort order."""
    return selection.head_and_tail(read_raw_records(spark, data_dir))


HEAD_AND_TAIL_SQL = f"""
    WITH ranked AS (SELECT *, count(*) OVER () + 1 - place AS from_end FROM {_ranked_records_sql(duck.RAW_RECORDS)})
    SELECT 'head' AS side, place, {duck.LINE} AS value FROM ranked WHERE place <= 100
    UNION ALL
    SELECT 'tail', from_end, {duck.LINE} FROM ranked WHERE from_end <= 100"""


def percentile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact record at each percentile of the sorted input."""
    return selection.select_percentile_records(read_raw_records(spark, data_dir))


PERCENTILES_SQL = f"""
    WITH ranked AS MATERIALIZED {_ranked_records_sql(duck.RAW_RECORDS)},
    wanted AS (
        SELECT pct, greatest(1, (pct * (SELECT count(*) FROM ranked) + 99) // 100) AS line_no FROM range(101) t(pct))
    SELECT pct, line_no, number, text FROM wanted JOIN ranked ON place = line_no"""


def text_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of each text's line range in the sorted input, with its record count and number range."""
    return selection.build_text_index(read_raw_records(spark, data_dir))


TEXT_BLOCKS_SQL = f"""
    SELECT text, min(place) AS first_line, max(place) AS last_line, count(*) AS record_count,
        count(DISTINCT number) AS distinct_numbers, min(number) AS min_number, max(number) AS max_number
    FROM {_ranked_records_sql(duck.RAW_RECORDS)} GROUP BY text"""
