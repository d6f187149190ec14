"""Sort and merge text files, dropping malformed lines, normalising the rest and keeping duplicates."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from linemill.arguments import PathLike, require_positive
from linemill.operators.plan_facts import estimate_num_partitions
from linemill.operators.records import format_records, parse_records, valid_records
from linemill.operators.selection import count_record_occurrences, rank_records
from linemill.operators.sorting import sort_records
from linemill.session import compute_partition_count, temporary_settings
from linemill.sources.commit import replacing
from linemill.sources.encoded import scan_decoded
from linemill.sources.files import file_sizes, partition_column_exprs
from linemill.sources.filesystem import (
    Location,
    validate_input_paths,
    validate_output_path,
)
from linemill.sources.parquet import read_table, write_table
from linemill.sources.small_groups import are_many_and_small, write_small_groups
from linemill.sources.text import (
    TextFolder,
    replace_with_lines,
    write_empty_partitions,
    write_partitioned_lines,
    write_lines,
)

_MIN_PART_BYTES = 64 << 20
_MIN_SHUFFLE_BLOCK_BYTES = 64 << 10
_DEFAULT_SPLIT_BYTES = 128 << 20

DONE_FILES = "_done"
DONE_FILES_SCHEMA = "file STRING, byte_count BIGINT"

_log = logging.getLogger(__name__)


class SortReport(NamedTuple):
    """Counts of the lines a sort wrote and the malformed lines it dropped."""

    kept_count: int
    dropped_count: int


def part_bytes_for(byte_count: int) -> int:
    """Return the target number of bytes per sort task, which is also the approximate part file size.

    With n map and n reduce tasks, a shuffle moves n * n blocks. Part size therefore grows with the square
    root of a large input's size, to avoid tiny shuffle blocks: 100 TB yields 39,000 parts of 2.6 GB.
    """
    return max(_MIN_PART_BYTES, math.isqrt(byte_count * _MIN_SHUFFLE_BLOCK_BYTES))


def estimate_sort_tasks(
    spark: SparkSession, byte_count: int, part_bytes: int | None = None
) -> int:
    """Estimate the number of tasks needed to sort ``byte_count`` bytes of text."""
    if part_bytes is None:
        part_bytes = part_bytes_for(byte_count)
    require_positive(part_bytes=part_bytes)
    return compute_partition_count(spark, byte_count, part_bytes)


def _byte_count(spark: SparkSession, paths: Sequence[PathLike]) -> int:
    return sum(
        location.extent().byte_count for location in validate_input_paths(spark, paths)
    )


def _warn_skipped_entries(location: Location) -> None:
    """Warn about skipped hidden entries, which may be data. Committed outputs are exempt, as theirs are metadata."""
    if not location.is_file() and not location.is_complete():
        for hidden_path in location.glob("/[._]*"):
            _log.warning(
                "%s is not read, because its name begins with '_' or '.'", hidden_path
            )


def write_sorted(
    records: DataFrame, output_path: PathLike, partitions: int | None = None
) -> None:
    """Write records as one sorted text dataset, overwriting existing output."""
    sorted_records = sort_records(
        records.select("number", "text"), partitions=partitions
    )
    write_lines(format_records(sorted_records), output_path)


def write_sorted_groups(
    records: DataFrame,
    output_path: PathLike,
    group_col: str,
    partitions: int | None = None,
    group_count: int | None = None,
) -> None:
    """Write one sorted text dataset per value of ``group_col``, in the folder ``<group_col>=<value>``.

    If the column may have high cardinality and has no null or empty values, pass its approximate cardinality as ``group_count``.
    """
    sorted_records = sort_records(
        records.select(group_col, "number", "text"),
        by=[group_col],
        partitions=partitions,
    )
    if group_count is None:
        write_lines(format_records(sorted_records), output_path, by=[group_col])
    else:
        write_partitioned_lines(
            format_records(sorted_records), output_path, group_col, group_count
        )


def merge_sorted(
    spark: SparkSession,
    paths: Sequence[PathLike],
    order: str = "utf16",
    part_bytes: int | None = None,
) -> DataFrame:
    """Return the records of all ``paths`` as one globally sorted DataFrame.

    A k-way merge with one reader per file runs on a single core. A range shuffle uses all cores, and
    also produces the correct order if an input is not actually sorted.
    """
    lines, task_count = _open_inputs(spark, paths, part_bytes)
    return sort_records(valid_records(lines), order, partitions=task_count)


def _open_inputs(
    spark: SparkSession, paths: Sequence[PathLike], part_bytes: int | None
) -> tuple[DataFrame, int]:
    """Return the lines of all paths and the number of tasks needed to sort them."""
    for location in validate_input_paths(spark, paths):
        _warn_skipped_entries(location)
    return scan_decoded(spark, paths), estimate_sort_tasks(
        spark, _byte_count(spark, paths), part_bytes
    )


def sort_into(
    spark: SparkSession,
    input_paths: Sequence[PathLike],
    folder: Location,
    order: str = "utf16",
    line_sep: str = "\n",
    part_bytes: int | None = None,
) -> SortReport:
    """Like :func:`merge_files`, but the caller must validate ``folder`` and accept losing its existing contents.

    Malformed lines pass through the shuffle as two nulls and are counted after it. Counting before the shuffle would
    count every line twice, because Spark also scans the input to sample the keys.
    """
    split_bytes = part_bytes_for(_byte_count(spark, input_paths))
    split_conf = (
        {"spark.sql.files.maxPartitionBytes": split_bytes}
        if split_bytes > _DEFAULT_SPLIT_BYTES
        else {}
    )
    with temporary_settings(spark, split_conf):
        lines, task_count = _open_inputs(spark, input_paths, part_bytes)
        sorted_records = sort_records(
            parse_records(lines).drop("ok"), order, partitions=task_count
        )
        observation = Observation()
        observed_records = sorted_records.observe(
            observation, count("number").alias("kept"), count("*").alias("read")
        )
        replace_with_lines(
            format_records(observed_records.filter("number IS NOT NULL")),
            folder,
            line_sep,
        )
    return SortReport(
        observation.get["kept"], observation.get["read"] - observation.get["kept"]
    )


def merge_files(
    spark: SparkSession,
    input_paths: Sequence[PathLike],
    output_path: PathLike,
    order: str = "utf16",
    line_sep: str = "\n",
    part_bytes: int | None = None,
) -> SortReport:
    """Merge text datasets into one, overwriting existing output. All paths are validated before any write."""
    with replacing(
        validate_output_path(
            spark, output_path, validate_input_paths(spark, input_paths)
        )
    ) as folder:
        return sort_into(spark, input_paths, folder, order, line_sep, part_bytes)


def sort_file(
    spark: SparkSession,
    input_path: PathLike,
    output_path: PathLike,
    order: str = "utf16",
    line_sep: str = "\n",
    part_bytes: int | None = None,
) -> SortReport:
    """Sort a text file, or a folder of them, by text and then number, and return the kept and dropped line counts.

    Files are read as UTF-8 unless a byte-order mark indicates UTF-16 or UTF-32. The output is always UTF-8.

    Blank or overlapping paths raise ``ValueError`` and a missing input raises ``FileNotFoundError``,
    before existing output is modified. The task count scales with the input size; pass
    ``part_bytes`` to override the target bytes per task.
    """
    return merge_files(spark, [input_path], output_path, order, line_sep, part_bytes)


def sort_each_file(
    spark: SparkSession, input_path: PathLike, output_path: PathLike
) -> None:
    """Sort each file in a folder independently, using one shuffle, and write it to ``file=<relative path>``.

    A file without valid lines gets an empty output. The ``_done`` table alongside the outputs lists every
    file with the number of bytes written for it.
    """
    output = validate_output_path(spark, output_path, [input_path])
    _sort_file_groups(TextFolder(spark, input_path), "file", "file", output)


def merge_each_folder(
    spark: SparkSession, input_path: PathLike, output_path: PathLike
) -> None:
    """Merge the files of each subfolder into ``merge_id=<subfolder name>``, using one shuffle for all subfolders.

    As with :func:`sort_each_file`, every merge gets an output, even an empty one, and a row in ``_done``.
    """
    output = validate_output_path(spark, output_path, [input_path])
    _sort_file_groups(
        TextFolder(spark, input_path),
        "merge_id",
        "substring_index(file, '/', 1)",
        output,
    )


def _sort_file_groups(
    folder: TextFolder, group_col: str, group_expr: str, output: Location
) -> None:
    """Group files by the SQL expression ``group_expr``, and write one sorted output per group."""
    aliased_expr = f"{group_expr} AS {group_col}"
    extent = folder.extent
    records = valid_records(folder.reusable_lines().selectExpr(aliased_expr, "value"))
    group_keys = folder.files().selectExpr(aliased_expr)
    with replacing(output) as target:
        if are_many_and_small(extent.file_count, extent.byte_count, target):
            # Add a placeholder row per input file, so that groups without valid lines are still written.
            padded_records = records.unionByName(group_keys, allowMissingColumns=True)
            task_count = max(
                estimate_num_partitions(padded_records),
                estimate_sort_tasks(output.spark, extent.byte_count),
            )
            sorted_records = sort_records(
                padded_records, by=[group_col], partitions=task_count
            )
            _write_done_files(
                write_small_groups(format_records(sorted_records), target, [group_col]),
                group_col,
                target,
            )
        else:
            write_sorted_groups(records, target, group_col)
            part_sizes = file_sizes(target).selectExpr(
                *partition_column_exprs({group_col: "STRING"}), "byte_count"
            )
            _write_done_files(
                part_sizes.union(group_keys.selectExpr("*", "0L")), group_col, target
            )
            group_sizes = read_table(
                output.spark,
                target / DONE_FILES,
                f"{group_col} STRING, byte_count BIGINT",
            )
            write_empty_partitions(
                group_sizes.filter("byte_count = 0").select(group_col), target
            )


def _write_done_files(part_sizes: DataFrame, group_col: str, output: Location) -> None:
    write_table(
        part_sizes.groupBy(group_col).agg(expr("sum(byte_count) AS byte_count")),
        output / DONE_FILES,
    )


def write_ranked(
    records: DataFrame, output_path: PathLike, ties: Sequence[str] = ()
) -> DataFrame:
    """Write sorted text, and return each line's ``line_no`` and ``value`` with its record's other columns.

    Both come from the same sort. ``ties`` lists the tie-breaker columns for equal records.
    """
    output = validate_output_path(records.sparkSession, output_path)
    ranked_lines = format_records(rank_records(records, ties))
    write_lines(ranked_lines, output)
    return ranked_lines


def sort_unique(records: DataFrame, output_path: PathLike) -> DataFrame:
    """Write deduplicated, sorted records, and return ``line_no``, ``copies`` and ``value``."""
    return write_ranked(count_record_occurrences(records), output_path)
