"""Sorted text with a sparse index, so that readers can seek to a key."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linemill.arguments import PathLike, require_positive
from linemill.functions.lines import stored_size
from linemill.functions.literals import sql_array
from linemill.functions.ordering import record_key
from linemill.operators.bisection import bucketize_numbers
from linemill.operators.generation import expand_counts
from linemill.operators.lookups import count_records_before_bounds
from linemill.operators.positions import SortedRows
from linemill.operators.records import RECORD_SCHEMA, format_records, valid_records
from linemill.operators.sorting import sort_records
from linemill.sources.files import require_committed_output
from linemill.sources.filesystem import validate_output_path
from linemill.sources.parquet import read_table, write_table
from linemill.sources.text import scan_numbered, write_lines
from linemill.sources.workspace import checkpoint

INDEX = "_index"
INDEX_SCHEMA = f"line_no BIGINT, byte_offset BIGINT, {RECORD_SCHEMA}"

# Line count of each non-empty part file, in file name order.
_PART_LINES = "_parts.json"


def write_indexed(
    records: DataFrame, output_path: PathLike, every: int = 128
) -> DataFrame:
    """Write sorted text and an index of the first line in each block of ``every`` lines; return the index.

    ``byte_offset`` is cumulative across part files in name order. Line sizes are aggregated per block
    before the shuffle, so the running total is computed over index entries rather than lines.
    """
    require_positive(every=every)
    spark = records.sparkSession
    output = validate_output_path(spark, output_path)
    lines = SortedRows(
        format_records(sort_records(records.select("number", "text"))),
        byte_offset=stored_size(),
    )
    write_lines(lines.rows, output)
    (output / _PART_LINES).write_json([size for size in lines.chunk_sizes() if size])
    blocks = (
        lines.rows.selectExpr("_chunk", f"{lines.line_no()} AS line_no", "value")
        .groupBy("_chunk", expr(f"(line_no - 1) DIV {every}"))
        .agg(
            expr("min(line_no) AS line_no"),
            expr("min_by(value, line_no) AS value"),
            expr(f"sum({stored_size()}) AS size"),
        )
    )
    offset = f"{lines.chunk_start('byte_offset')} + sum(size) OVER (PARTITION BY _chunk ORDER BY line_no) - size"
    entries = blocks.selectExpr("line_no", f"{offset} AS byte_offset", "value").filter(
        f"(line_no - 1) % {every} = 0"
    )
    write_table(valid_records(entries), output / INDEX)
    return read_table(spark, output / INDEX, INDEX_SCHEMA)


def read_key_ranges(
    spark: SparkSession, path: PathLike, ranges: DataFrame
) -> DataFrame:
    """Read key ranges from an indexed output, returning ``range_id``, the global ``line_no`` and ``value``.

    Each range runs from (``number``, ``text``) to (``end_number``, ``end_text``), inclusive. Reversed ranges and
    ranges containing a null match nothing. The index maps each range to blocks (the lines between index entries),
    and only part files containing those blocks are read. Lines are joined to ranges on the block ID, ``stretch``.
    """
    output = require_committed_output(spark, path)
    entries = read_table(spark, output / INDEX, INDEX_SCHEMA)
    *line_offsets, line_count = accumulate(
        (output / _PART_LINES).read_json(), initial=0
    )
    (block_size,) = (
        entries.filter("line_no > 1")
        .selectExpr(f"coalesce(min(line_no) - 1, {max(line_count, 1)})")
        .first()
    )

    bound_exprs = (
        f"{record_key()} AS low",
        f"{record_key('end_text', 'end_number')} AS high",
    )
    valid_ranges = ranges.select(
        "range_id", "number", "text", "end_number", "end_text"
    ).dropna()
    valid_ranges = valid_ranges.selectExpr(
        "*", "range_id AS lookup_id", *bound_exprs
    ).filter("low <= high")
    matched = valid_ranges.join(
        count_records_before_bounds(entries, valid_ranges), "lookup_id"
    ).filter("before_upper > 0")
    block_exprs = "greatest(before_lower - 1, 0) AS first", "before_upper - 1 AS last"
    block_ranges = checkpoint(
        matched.selectExpr("range_id", "low", "high", *block_exprs)
    )

    parts = [part for part, size in output.file_sizes("/part-*").items() if size]
    line_ranges = block_ranges.selectExpr(
        f"first * {block_size} AS start", f"(last + 1) * {block_size} - 1 AS end"
    )
    part_indices = _find_overlapping_parts(line_ranges, line_offsets)
    offsets_expr = sql_array((line_offsets[idx] for idx in part_indices), "BIGINT")
    lines = scan_numbered(spark, [parts[idx] for idx in part_indices])
    lines = lines.selectExpr(
        f"get({offsets_expr}, source_idx) + line_no AS line_no",
        "value",
        "value AS line",
    )
    keyed = valid_records(lines).selectExpr(
        "*", f"(line_no - 1) DIV {block_size} AS stretch", f"{record_key()} AS key"
    )
    # Force a sort-merge join: Spark underestimates the size of the exploded ranges and would broadcast them.
    joined = keyed.join(_explode_range_blocks(block_ranges).hint("merge"), "stretch")
    return joined.filter("(key < low OR key > high) IS NOT TRUE").selectExpr(
        "range_id", "line_no", "line AS value"
    )


def _find_overlapping_parts(
    line_ranges: DataFrame, line_offsets: list[int]
) -> list[int]:
    """Return the indices of the part files that overlap any zero-based line range from ``start`` to ``end``."""
    part_ranges = bucketize_numbers(
        bucketize_numbers(line_ranges, "start", line_offsets[1:], "first"),
        "end",
        line_offsets[1:],
        "last",
    )
    max_end_by_start = dict(part_ranges.groupBy("first").agg(F.max("last")).collect())
    running_max_end = accumulate(
        (max_end_by_start.get(idx, -1) for idx in range(len(line_offsets))), max
    )
    return [idx for idx, max_end in enumerate(running_max_end) if idx <= max_end]


def _explode_range_blocks(block_ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per block. Keys can be large, so only the first and last blocks carry them."""
    exploded = expand_counts(
        block_ranges.selectExpr("*", "last - first + 1 AS stretches"),
        ["range_id"],
        "stretches",
    )
    bound_exprs = (
        "IF(position = 0, low, NULL) AS low",
        "IF(position = stretches - 1, high, NULL) AS high",
    )
    return exploded.selectExpr("range_id", "first + position AS stretch", *bound_exprs)


def read_between(
    spark: SparkSession, path: PathLike, low: tuple[int, str], high: tuple[int, str]
) -> DataFrame:
    """Read the records between two inclusive ``(number, text)`` bounds from an indexed output, in no particular order."""
    bounds = dict(zip(("number", "text", "end_number", "end_text"), (*low, *high)))
    range_df = spark.createDataFrame(pa.Table.from_pylist([{"range_id": 0, **bounds}]))
    return valid_records(read_key_ranges(spark, path, range_df).select("value"))
