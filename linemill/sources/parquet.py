"""Read and write typed Parquet tables, optionally preserving row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike
from linemill.functions.literals import quoted
from linemill.sources.commit import replacing
from linemill.sources.files import (
    PositionedRows,
    require_committed_output,
    load,
    validate_overwrite_target,
    make_overwrite_writer,
)


def write_table(df: DataFrame, path: PathLike, by: Sequence[str] = ()) -> None:
    """Write rows in their current order, overwriting previous output and optionally partitioning on ``by``."""
    with replacing(validate_overwrite_target(df, path)) as folder:
        make_overwrite_writer(df, by).parquet(folder.path)


def read_table(spark: SparkSession, path: PathLike, schema: str) -> DataFrame:
    """Read a committed table with no ordering guarantee. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(
        require_committed_output(spark, path).pattern
    )


def read_ordered_table(
    spark: SparkSession,
    path: PathLike,
    schema: str,
    by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the partition columns ``by`` (name to SQL type), ``line_no`` in stored order, and the ``schema`` columns."""
    by = by or {}
    location = require_committed_output(spark, path)
    table_df = load(spark.read.format("parquet").schema(schema), [location])
    indexed_df = table_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "0 AS _start",
        "_metadata.row_index AS _row",
    )
    positioned = PositionedRows(indexed_df, [location])
    return positioned.numbered_by_folder(positioned.splits(), by).selectExpr(
        *by, "line_no", *map(quoted, table_df.columns)
    )
