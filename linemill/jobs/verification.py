"""Verify a sort by comparing its input and output files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike
from linemill.jobs.sort import sort_file
from linemill.operators.descents import compute_order_stats
from linemill.sources.encoded import decoded_list
from linemill.sources.filesystem import Location

VERIFIED_MARKER = "_VERIFIED"

_METRIC_COLUMNS = ("line_count", "record_count", "descent_count", "checksum")
_SCHEMA = pa.schema(
    [
        ("side", pa.string()),
        *((name, pa.int64()) for name in _METRIC_COLUMNS[:-1]),
        ("checksum", pa.decimal128(38, 0)),
    ]
)


class VerificationError(RuntimeError):
    """Raised when an output is not the sorted form of its input."""


def verify_sorted(
    spark: SparkSession, input_path: PathLike, output_path: PathLike
) -> DataFrame:
    """Verify the output against the input, and return one row of metrics per ``side``.

    Raises :class:`VerificationError` unless the output is sorted, has no malformed lines, and matches
    the input's record count and checksum. Files are decoded the same way as for sorting.
    """
    order_stats = compute_order_stats(
        decoded_list(spark, [input_path, output_path]).numbered(),
        ["source_idx"],
        as_read=True,
    )
    stats_by_source = {row["source_idx"]: row.asDict() for row in order_stats.collect()}
    input_stats, output_stats = (
        {name: stats_by_source.get(side, {}).get(name, 0) for name in _METRIC_COLUMNS}
        for side in (0, 1)
    )
    failures = {
        "is out of order": output_stats["descent_count"] > 0,
        "has malformed lines": output_stats["line_count"]
        != output_stats["record_count"],
        "has lost or gained records": output_stats["record_count"]
        != input_stats["record_count"],
        "has other records than the input": output_stats["checksum"]
        != input_stats["checksum"],
    }
    if any(failures.values()):
        raise VerificationError(
            f"{output_path} "
            + " and ".join(message for message, failed in failures.items() if failed)
        )
    report_rows = [{"side": "input", **input_stats}, {"side": "output", **output_stats}]
    return spark.createDataFrame(pa.Table.from_pylist(report_rows, _SCHEMA))


def sort_and_verify(
    spark: SparkSession, input_path: PathLike, output_path: PathLike
) -> DataFrame:
    """Sort a file, verify the written output, and only then mark it ``_VERIFIED``."""
    sort_file(spark, input_path, output_path)
    report = verify_sorted(spark, input_path, output_path)
    (Location(spark, output_path) / VERIFIED_MARKER).touch()
    return report
