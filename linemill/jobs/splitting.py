"""Split an ordered dataset into contiguous shards or pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.arguments import PathLike, require_positive
from linemill.functions.lines import stored_size
from linemill.functions.shards import DEFAULT_SHARDS, shard_at
from linemill.operators.positions import SortedRows
from linemill.operators.records import RECORD_SCHEMA, format_records
from linemill.operators.sorting import sort_records, sort_rows
from linemill.session import get_shuffle_partitions
from linemill.sources.filesystem import Location, validate_output_path
from linemill.sources.parquet import read_table, write_table
from linemill.sources.text import write_lines

MANIFEST = "_manifest"

MAX_PIECE_BYTES = 500_000_000


def _assign_shards(sorted_rows: DataFrame, shards: int) -> DataFrame:
    """Assign rows to balanced shards without a shuffle, so that multiple tasks write each shard's files."""
    rows = SortedRows(sorted_rows)
    shard_expr = shard_at("(_position - 1)", rows.count, shards)
    return (
        rows.numbered("_position")
        .selectExpr("*", f"{shard_expr} AS shard")
        .sortWithinPartitions("shard", "_position")
    )


def _store_manifest(manifest: DataFrame, output: Location) -> DataFrame:
    write_table(manifest, output / MANIFEST)
    return read_table(output.spark, output / MANIFEST, manifest.schema.toDDL())


def reshard_lines(
    lines: DataFrame,
    sort_cols: list[str],
    output_path: PathLike,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Sort lines by ``sort_cols`` and write them to ``shard=<n>`` partitions balanced by line count.

    Lines are written unchanged, except that a null becomes an empty line.
    """
    require_positive(shards=shards)
    output = validate_output_path(lines.sparkSession, output_path)
    sorted_lines = sort_rows(lines.select(*sort_cols, "value"), sort_cols).selectExpr(
        "coalesce(value, '') AS value"
    )
    write_lines(_assign_shards(sorted_lines, shards), output, by=["shard"])


def split_sorted_evenly(
    records: DataFrame, output_path: PathLike, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Write sorted records as Parquet shards balanced by row count, and return the manifest written alongside them.

    The manifest is computed from the written files. It holds each shard's record count and its first and last record.
    """
    require_positive(shards=shards)
    spark = records.sparkSession
    output = validate_output_path(spark, output_path)
    sharded_records = _assign_shards(
        sort_records(records.select("number", "text")), shards
    )
    write_table(sharded_records.drop("_position"), output, by=["shard"])
    written_records = read_table(
        spark, output, f"{RECORD_SCHEMA}, shard BIGINT"
    ).selectExpr(
        "shard",
        "struct(_metadata.file_name, _metadata.row_index, number, text) AS placed",
    )
    shard_stats = written_records.groupBy("shard").agg(
        expr("count(*) AS record_count"),
        expr("min(placed) AS head"),
        expr("max(placed) AS tail"),
    )
    manifest = shard_stats.selectExpr(
        "shard",
        "record_count",
        "head.number AS first_number",
        "head.text AS first_text",
        "tail.number AS last_number",
        "tail.text AS last_text",
    )
    return _store_manifest(manifest, output)


def split_sorted_by_size(
    records: DataFrame,
    output_path: PathLike,
    pieces: int = 64,
    max_piece_bytes: int = MAX_PIECE_BYTES,
) -> DataFrame:
    """Write sorted text as similarly sized pieces of one file each, and return the manifest written alongside them.

    The target piece size is the total size divided by ``pieces``, capped at ``max_piece_bytes``, which also bounds
    what one task writes per file. Each line is assigned to the piece that contains its first byte.
    """
    require_positive(pieces=pieces, max_piece_bytes=max_piece_bytes)
    spark = records.sparkSession
    output = validate_output_path(spark, output_path)
    sorted_lines = format_records(sort_records(records.select("number", "text")))
    lines = SortedRows(
        sorted_lines.selectExpr("value", f"{stored_size()} AS size"), byte_offset="size"
    )
    byte_count = lines.total("byte_offset")
    target_bytes = max(1, min(-(-byte_count // pieces), max_piece_bytes))
    agg_exprs = [
        "min(line_no) AS first_line",
        "count(*) AS line_count",
        "sum(size) AS byte_count",
    ]
    assigned_lines = lines.with_total_in_place("byte_offset").selectExpr(
        "*", f"byte_offset DIV {target_bytes} AS piece_no"
    )
    task_count = max(
        1,
        min(
            -(-byte_count // target_bytes),
            max(get_shuffle_partitions(spark), byte_count // MAX_PIECE_BYTES),
        ),
    )
    partitioned_lines = assigned_lines.repartitionById(
        task_count, expr(f"int(piece_no % {task_count})")
    )
    write_lines(
        partitioned_lines.sortWithinPartitions("piece_no", "line_no"),
        output,
        by=["piece_no"],
    )
    return _store_manifest(
        assigned_lines.groupBy("piece_no").agg(*map(expr, agg_exprs)), output
    )
