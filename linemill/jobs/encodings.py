"""Sort files with different Unicode encodings into a single UTF-8 output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike
from linemill.functions.lines import canonical_line, checksum
from linemill.jobs.sort import estimate_sort_tasks, write_sorted
from linemill.operators.records import parse_records, valid_records
from linemill.sources.commit import replacing
from linemill.sources.encoded import SPLIT_BYTES, decoded_lines, inspect_files
from linemill.sources.filesystem import validate_input_path, validate_output_path
from linemill.sources.listing import list_files
from linemill.sources.parquet import read_table, write_table

_REPORT = "_files"


def sort_mixed_encodings(
    spark: SparkSession,
    input_path: PathLike,
    output_path: PathLike,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Sort UTF-8, UTF-16 and UTF-32 files like ``sort_file``, and return a per-file report.

    The report requires an extra pass and is written alongside the output. For each ``file`` it contains
    the ``encoding``, ``byte_count``, ``kept_count``, ``dropped_count`` and ``checksum``, which is the sum
    of the CRC-32 values of the file's output lines.
    """
    source = validate_input_path(spark, input_path)
    output = validate_output_path(spark, output_path, [input_path])
    files = inspect_files(list_files(source).select("file"), source)
    lines = decoded_lines(source, files, split_bytes)
    count_exprs = "count_if(ok) AS kept_count", "count_if(NOT ok) AS dropped_count"
    agg_exprs = *count_exprs, f"{checksum(canonical_line())} AS checksum"
    file_stats = files.join(
        parse_records(lines).groupBy("file").agg(*map(expr, agg_exprs)), "file", "left"
    ).fillna(0)
    report = file_stats.select(
        "file", "encoding", "byte_count", "kept_count", "dropped_count", "checksum"
    )
    with replacing(output) as folder:
        write_sorted(
            valid_records(lines),
            folder,
            estimate_sort_tasks(spark, source.extent().byte_count),
        )
        write_table(report, folder / _REPORT)
    return read_table(spark, output / _REPORT, report.schema.toDDL())
