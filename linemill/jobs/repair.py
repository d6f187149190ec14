"""Write sorted text as pieces with a manifest, and detect and rebuild missing or corrupt pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from linemill.arguments import PathLike, require_positive
from linemill.functions.lines import checksum
from linemill.functions.shards import shard_at, shard_span
from linemill.jobs.splitting import MANIFEST
from linemill.jobs.verification import VerificationError
from linemill.operators.positions import SortedRows
from linemill.operators.records import format_records, valid_records
from linemill.operators.selection import select_records_in_spans
from linemill.operators.sorting import sort_records
from linemill.sources.files import require_committed_output
from linemill.sources.filesystem import Location, validate_output_path
from linemill.sources.listing import list_files
from linemill.sources.parquet import read_table, write_table
from linemill.sources.text import (
    read_outputs,
    replace_with_lines,
    scan_lines,
    write_lines,
)
from linemill.sources.workspace import checkpoint

_METRIC_COLUMNS = ["line_count", "byte_count", "checksum", "digest"]
_MANIFEST_SCHEMA = "piece_no BIGINT, line_count BIGINT, byte_count BIGINT, checksum DECIMAL(38, 0), digest BIGINT"


def write_pieces(
    spark: SparkSession, input_path: PathLike, dataset_path: PathLike, pieces: int = 64
) -> None:
    """Sort the input into ``piece_no=<n>`` partitions balanced by line count, and write a manifest of their metrics."""
    require_positive(pieces=pieces)
    dataset = validate_output_path(spark, dataset_path, [input_path])
    sorted_rows = SortedRows(sort_records(valid_records(scan_lines(spark, input_path))))
    lines = _assign_pieces(sorted_rows.numbered(), sorted_rows.count, pieces)
    write_lines(lines, dataset, by=["piece_no"])
    write_table(_compute_piece_metrics(lines), dataset / MANIFEST)


def repair_pieces(
    spark: SparkSession, input_path: PathLike, dataset_path: PathLike
) -> DataFrame:
    """Rebuild from the input only those pieces that no longer match the manifest.

    Only the key ranges containing missing or corrupt pieces are sorted. If the rebuilt pieces do not match
    the manifest, this raises :class:`VerificationError` and replaces nothing.

    Returns each ``piece_no`` with its ``finding`` (``intact``, ``missing`` or ``damaged``), and the ``line_count``
    and ``checksum`` of its files after the repair. The checksum is the sum of each line's position times its CRC-32.
    """
    dataset = require_committed_output(
        spark, validate_output_path(spark, dataset_path, [input_path])
    )
    manifest = read_table(spark, dataset / MANIFEST, _MANIFEST_SCHEMA)
    initial_metrics = checkpoint(_compute_file_metrics([dataset], dataset))
    invalid_pieces = sorted(
        row["piece_no"] for row in manifest.exceptAll(initial_metrics).collect()
    )
    if invalid_pieces:
        _rebuild_pieces(
            scan_lines(spark, input_path), dataset, manifest, invalid_pieces
        )
    repaired_metrics = _compute_file_metrics(
        [dataset / f"piece_no={piece_no}" for piece_no in invalid_pieces], dataset
    )

    is_invalid = col("piece_no").isin(invalid_pieces)
    finding = (
        when(~is_invalid, "intact")
        .when(col("was_there"), "damaged")
        .otherwise("missing")
        .alias("finding")
    )
    existing_pieces = initial_metrics.selectExpr("piece_no", "true AS was_there")
    final_metrics = (
        initial_metrics.filter(~is_invalid)
        .union(repaired_metrics.filter(is_invalid))
        .join(manifest, "piece_no", "semi")
    )
    return checkpoint(
        final_metrics.join(existing_pieces, "piece_no", "left").select(
            "piece_no", finding, "line_count", "checksum"
        )
    )


def _rebuild_pieces(
    input_lines: DataFrame,
    dataset: Location,
    manifest: DataFrame,
    invalid_pieces: list[int],
) -> None:
    total_lines, piece_count = manifest.selectExpr(
        "sum(line_count)", "count(*)"
    ).first()
    spans = [
        (span.start + 1, span.stop)
        for span in (
            shard_span(piece_no, total_lines, piece_count)
            for piece_no in invalid_pieces
        )
    ]
    lines = _assign_pieces(
        select_records_in_spans(valid_records(input_lines), total_lines, spans),
        total_lines,
        piece_count,
    )
    mismatches = (
        manifest.filter(col("piece_no").isin(invalid_pieces))
        .exceptAll(_compute_piece_metrics(lines))
        .collect()
    )
    if mismatches:
        piece_numbers = ", ".join(
            map(str, sorted(row["piece_no"] for row in mismatches))
        )
        raise VerificationError(
            f"the input no longer gives these pieces of {dataset}: {piece_numbers}"
        )
    replace_with_lines(lines, dataset, by=["piece_no"], keep_other_groups=True)


def _assign_pieces(
    ranked_records: DataFrame, total_lines: int, pieces: int
) -> DataFrame:
    """Assign ranked records to pieces, returning ``piece_no``, ``line_no`` within the piece, and ``value``."""
    assigned_lines = format_records(ranked_records).selectExpr(
        "*", f"{shard_at('(line_no - 1)', total_lines, pieces)} AS piece_no"
    )
    line_no_expr = f"line_no - piece_no * {total_lines // pieces} - least(piece_no, {total_lines % pieces}) AS line_no"
    return assigned_lines.selectExpr(
        "piece_no", line_no_expr, "value"
    ).sortWithinPartitions("piece_no", "line_no")


def _compute_piece_metrics(lines: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(*) AS line_count",
        "sum(octet_length(value) + 1) AS byte_count",
        f"{checksum('value', weight='line_no')} AS checksum",
        "bit_xor(xxhash64(line_no, value)) AS digest",
    ]
    return lines.groupBy("piece_no").agg(*map(expr, agg_exprs))


def _compute_file_metrics(folders: list[Location], dataset: Location) -> DataFrame:
    """Return the total file size of every piece that has files, with line metrics for the pieces under ``folders``."""
    piece_no = expr("bigint(regexp_extract(file, '^piece_no=([0-9]+)/')) AS piece_no")
    sizes = (
        list_files(dataset)
        .groupBy(piece_no)
        .agg(F.sum("byte_count").alias("byte_count"))
    )
    lines = read_outputs(dataset.spark, folders, {"piece_no": "BIGINT"})
    return sizes.join(
        _compute_piece_metrics(lines).drop("byte_count"), "piece_no", "left"
    ).select("piece_no", *_METRIC_COLUMNS)
