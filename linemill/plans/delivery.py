"""Queries that shard, split, bucket or index sorted data for delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import indexing, splitting
from linemill.operators import buckets
from linemill.plans import duck
from linemill.plans.inputs import read_raw_records, typed_records
from linemill.sources.tables import table
from linemill.sources.workspace import make_temp_path

_LINES_WITH_OFFSETS = f"""(
    SELECT *, (sum(size) OVER (ORDER BY line_no) - size)::BIGINT AS byte_offset
    FROM (
        SELECT row_number() OVER (ORDER BY {duck.SORT_ORDER}) AS line_no, number, text, strlen({duck.LINE}) + 1 AS size
        FROM {duck.RAW_RECORDS}))"""


def split_sorted_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted typed table as eight shards balanced by row count and return their manifest."""
    return splitting.split_sorted_evenly(
        typed_records(spark, data_dir), make_temp_path(spark, "split_sorted_evenly")
    )


EVEN_SHARDS_SQL = f"""
    SELECT shard, count(*) AS record_count,
        first(number ORDER BY {duck.SORT_ORDER}) AS first_number, first(text ORDER BY {duck.SORT_ORDER}) AS first_text,
        last(number ORDER BY {duck.SORT_ORDER}) AS last_number, last(text ORDER BY {duck.SORT_ORDER}) AS last_text
    FROM (SELECT *, ntile(8) OVER (ORDER BY {duck.SORT_ORDER}) - 1 AS shard FROM {duck.TYPED_RECORDS})
    GROUP BY shard"""


def split_sorted_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted input as text files of roughly equal byte size and return their manifest."""
    return splitting.split_sorted_by_size(
        read_raw_records(spark, data_dir), make_temp_path(spark, "split_sorted_by_size")
    )


SIZED_PIECES_SQL = f"""
    SELECT byte_offset // budget AS piece_no, min(line_no) AS first_line, count(*) AS line_count,
        sum(size)::BIGINT AS byte_count
    FROM (SELECT *, least((sum(size) OVER () + 63) // 64, 500000000)::BIGINT AS budget FROM {_LINES_WITH_OFFSETS})
    GROUP BY piece_no"""


def sparse_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted input with an index of every 128th line's key and byte offset, and return the index."""
    return indexing.write_indexed(
        read_raw_records(spark, data_dir), make_temp_path(spark, "sparse_index")
    )


INDEX_ENTRIES_SQL = f"SELECT line_no, byte_offset, number, text FROM {_LINES_WITH_OFFSETS} WHERE line_no % 128 = 1"


def read_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted input with its index, then read each key range, skipping files outside the range."""
    output_path = make_temp_path(spark, "read_key_range")
    indexing.write_indexed(read_raw_records(spark, data_dir), output_path)
    return indexing.read_key_ranges(
        spark, output_path, table(spark, data_dir, "key_ranges")
    )


LINES_IN_RANGES_SQL = f"""
    SELECT range_id, line_no, value
    FROM (
        SELECT range_id, {duck.SORT_KEY} AS low, struct_pack(t := {duck.utf16_sort_key("end_text")}, n := end_number) AS high
        FROM key_ranges WHERE COLUMNS(*) IS NOT NULL)
    JOIN (SELECT line_no, {duck.LINE} AS value, {duck.SORT_KEY} AS key FROM {_LINES_WITH_OFFSETS}) ON key >= low AND key <= high"""


def prefix_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the typed table by text prefix, splitting buckets that hold more than 1/64 of the records."""
    return buckets.compute_prefix_buckets(typed_records(spark, data_dir))


PREFIX_BUCKETS_SQL = f"""
    WITH RECURSIVE texts AS (SELECT text, count(*) AS records FROM {duck.TYPED_RECORDS} GROUP BY text),
    refined AS (
        SELECT text, records, 0 AS depth, (sum(records) OVER () + 63) // 64 AS most FROM texts
        UNION ALL
        SELECT text, records, depth + 1, most FROM refined
        WHERE depth < 12 AND depth <= length(text)
        QUALIFY sum(records) OVER (PARTITION BY left(text, depth)) > most)
    SELECT left(text, depth) AS prefix, depth > length(text) AS is_closed,
        sum(records)::BIGINT AS record_count, count(*) AS text_count
    FROM (SELECT text, records, max(depth) AS depth FROM refined GROUP BY text, records)
    GROUP BY prefix, is_closed"""
