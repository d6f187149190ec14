"""Clean lines (``file_id``, ``line_no``, ``value``) without sorting them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from linemill.arguments import PathLike
from linemill.functions.lines import canonical_line, malformed_reason
from linemill.operators.positions import checkpoint_sorted, with_preceding_aggregate
from linemill.operators.records import valid_records
from linemill.operators.sorting import sort_rows
from linemill.sources.filesystem import validate_output_path
from linemill.sources.parquet import write_table
from linemill.sources.text import write_lines

QUARANTINE_SCHEMA = "file_id BIGINT, line_no BIGINT, value STRING, reason STRING"


class RowCounts(NamedTuple):
    """Counts of the rows a job kept and dropped."""

    kept: int
    dropped: int


def normalize_files(lines: DataFrame, output_path: PathLike) -> DataFrame:
    """Write the valid lines in canonical form, in file and line order, and return the written rows.

    Each row has the line's new ``line_no`` in its file, its ``source_line_no`` and whether it was ``changed``.
    """
    output = validate_output_path(lines.sparkSession, output_path)
    records = valid_records(
        lines.selectExpr(
            "file_id", "line_no AS source_line_no", "value", "value AS raw"
        )
    )
    cleaned = records.selectExpr(
        "file_id",
        "source_line_no",
        f"{canonical_line()} AS value",
        f"raw != {canonical_line()} AS changed",
    )
    sorted_lines = checkpoint_sorted(sort_rows(cleaned, ["file_id", "source_line_no"]))
    write_lines(sorted_lines, output)
    renumbered = with_preceding_aggregate(
        sorted_lines, "above", "sum", "1", ["file_id"]
    )
    return renumbered.selectExpr(
        "file_id", "above + 1 AS line_no", "source_line_no", "value", "changed"
    )


def quarantine_malformed(
    lines: DataFrame, clean_path: PathLike, quarantine_path: PathLike
) -> RowCounts:
    """Write valid records to one table, and malformed lines with their ``reason`` to a quarantine table.

    Raises ``RuntimeError`` if the two output row counts do not sum to the input row count.
    """
    spark = lines.sparkSession
    clean_output = validate_output_path(spark, clean_path)
    quarantine_output = validate_output_path(spark, quarantine_path, [clean_output])
    malformed = lines.selectExpr("*", f"{malformed_reason('value')} AS reason").filter(
        "reason IS NOT NULL"
    )
    counts = RowCounts(
        _write_and_count(valid_records(lines), clean_output),
        _write_and_count(malformed, quarantine_output),
    )
    line_count = lines.count()
    if sum(counts) != line_count:
        raise RuntimeError(
            f"{line_count} lines were read, but {counts.kept} kept and {counts.dropped} quarantined"
        )
    return counts


def _write_and_count(df: DataFrame, path: PathLike) -> int:
    observation = Observation()
    write_table(df.observe(observation, expr("count(*) AS rows")), path)
    return observation.get["rows"]
