"""Concatenate text files in a given order. Lines are not parsed, so blank and malformed lines are preserved.

List positions and split offsets determine the order, so the jobs read each input once and never shuffle lines
(:mod:`linemill.sources.splicing`), regardless of list length or how many lists reference a file.

In a list of paths, each file may use any encoding that :mod:`linemill.sources.encoded` supports. The output is UTF-8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from linemill.arguments import PathLike, require_positive
from linemill.operators.generation import expand_counts
from linemill.operators.joins import skew_aware_join
from linemill.operators.plan_facts import get_broadcast_threshold
from linemill.operators.positions import SortedRows, with_preceding_sums
from linemill.operators.sorting import sort_rows
from linemill.session import get_shuffle_partitions
from linemill.sources.commit import replacing, staging_in, swap_entries
from linemill.sources.encoded import decoded_list
from linemill.sources.filesystem import (
    CURRENT_RUN_PART_PREFIX,
    Location,
    validate_output_path,
)
from linemill.sources.parquet import read_table, write_table
from linemill.sources.splicing import PART_BYTES, splice, spool
from linemill.sources.text import (
    TextFolder,
    TextSourceList,
    read_output,
    require_line_sep,
)
from linemill.sources.workspace import checkpoint

SOURCES = "_sources"
SOURCES_SCHEMA = "list_id BIGINT, list_pos BIGINT, file STRING, line_count BIGINT, lines_before BIGINT"
FAILED_LISTS = "_failed"
FAILED_LISTS_SCHEMA = "list_id BIGINT, file STRING"

_BLOCK_LINES = 256
# Estimated broadcast size of one source block row, excluding the file name.
_SOURCE_ROW_BYTES = 64


def concat_files(spark: SparkSession, paths: Sequence[PathLike]) -> DataFrame:
    """Return the lines of all ``paths`` in list order, then line order: ``source_idx``, ``line_no`` and ``value``.

    Each split is shuffled directly to its target partition, without sampling. If the two index columns are enough
    and row order does not matter, :func:`~linemill.sources.text.scan_numbered` provides them without a shuffle.
    """
    return decoded_list(spark, paths).in_order(get_shuffle_partitions(spark))


def concat_to_file(
    spark: SparkSession,
    input_paths: Sequence[PathLike],
    output_path: PathLike,
    line_sep: str = "\n",
    part_bytes: int = PART_BYTES,
) -> None:
    """Concatenate the inputs into one dataset. A missing input is reported before existing output is modified.

    Splits and files smaller than ``part_bytes`` are packed into part files of about that size.
    """
    require_positive(part_bytes=part_bytes)
    require_line_sep(line_sep)
    output = validate_output_path(spark, output_path, input_paths)
    inputs = decoded_list(spark, input_paths)
    with replacing(output) as output_dir:
        write_in_list_order(
            inputs, inputs.split_lines(), output_dir, line_sep, part_bytes
        )


def write_in_list_order(
    inputs: TextSourceList,
    lines: DataFrame,
    output_dir: Location,
    line_sep: str = "\n",
    part_bytes: int = PART_BYTES,
) -> None:
    """Write a dataset to a directory with no existing data. ``lines`` must retain the split layout of ``inputs``."""
    with staging_in(output_dir) as spool_dir:
        segments = inputs.with_sources(
            spool(lines, ["_file", "_start"], spool_dir, line_sep, part_bytes)
        )
        ref_counted_segments = segments.selectExpr(
            "*", "count(*) OVER (PARTITION BY _file, _start) AS uses", "'' AS folder"
        )
        sorted_segments = SortedRows(
            sort_rows(ref_counted_segments, ["source_idx", "_path", "_start"]),
            offset="byte_count",
        )
        splice(sorted_segments.with_totals_before(), spool_dir, output_dir, part_bytes)
    if not sorted_segments.count:
        (output_dir / f"{CURRENT_RUN_PART_PREFIX}-0.txt").touch()
    output_dir.mark_complete()


def concat_lists(
    lists: DataFrame,
    input_path: PathLike,
    output_path: PathLike,
    part_bytes: int = PART_BYTES,
) -> None:
    """Concatenate many lists of UTF-8 files at once, writing each to the partition directory ``list_id=<id>``.

    ``lists`` has ``list_id``, ``list_pos`` and ``file``, a path relative to the input directory. If a list
    references a missing file, its output is unchanged and the ``_failed`` table records its first missing file.
    Every other list gets an output, even an empty one, which replaces its previous output once all are
    written. The ``_sources`` table maps each list's line ranges to their source files.
    """
    require_positive(part_bytes=part_bytes)
    spark = lists.sparkSession
    lists = lists.select("list_id", "list_pos", "file")
    output = validate_output_path(spark, output_path, [input_path])
    input_dir = TextFolder(spark, input_path)
    with staging_in(output) as staging:
        segments = spool(
            input_dir.narrowed(lists).split_lines(),
            ["file", "start"],
            staging,
            "\n",
            part_bytes,
        )
        referenced_files = input_dir.files().join(
            lists.groupBy("file").agg(count("*").alias("uses")), "file"
        )
        entries = checkpoint(
            skew_aware_join(
                lists, referenced_files.join(segments, "file", "left"), ["file"], "left"
            )
        )
        failed_lists = (
            entries.filter("uses IS NULL")
            .groupBy("list_id")
            .agg(expr("min_by(file, list_pos) AS file"))
        )
        write_table(failed_lists, staging / FAILED_LISTS)
        failed_lists = read_table(spark, staging / FAILED_LISTS, FAILED_LISTS_SCHEMA)

        sorted_entries = sort_rows(
            skew_aware_join(entries, failed_lists, ["list_id"], "anti"),
            ["list_id", "list_pos", "start"],
        )
        entries_with_offsets = checkpoint(
            with_preceding_sums(
                sorted_entries,
                ["list_id"],
                offset="byte_count",
                lines_before="line_count",
            )
        )
        splice(
            entries_with_offsets.selectExpr(
                "*", "concat('list_id=', list_id, '/') AS folder"
            ),
            staging,
            staging,
            part_bytes,
        )
        sources = entries_with_offsets.filter("line_count > 0").select(
            "list_id", "list_pos", "file", "line_count", "lines_before"
        )
        write_table(sources, staging / SOURCES)

        staged_dirs = entries_with_offsets.selectExpr(
            "concat('list_id=', list_id) AS entry"
        ).distinct()
        staged_dirs = staged_dirs.union(
            spark.sql(f"VALUES '{SOURCES}', '{FAILED_LISTS}'")
        )
        swap_entries(
            staged_dirs.selectExpr(
                "entry", f"concat('{staging.name}/', entry) AS successor"
            ),
            output,
        )
    output.mark_complete()


def read_concatenated(spark: SparkSession, output_path: PathLike) -> DataFrame:
    """Read the output of :func:`concat_lists`: ``list_id``, ``line_no``, the source ``file`` and ``value``.

    A failed list has one row, with line number 0, its first missing file and a null value.
    """
    output = Location(spark, output_path)
    lines = read_output(spark, output, {"list_id": "BIGINT"}, line_sep="\n")
    failed_lists = read_table(spark, output / FAILED_LISTS, FAILED_LISTS_SCHEMA)
    lines_with_source = (
        lines.selectExpr("*", f"line_no DIV {_BLOCK_LINES} AS block")
        .join(
            _explode_source_blocks(read_table(spark, output / SOURCES, SOURCES_SCHEMA)),
            ["list_id", "block"],
        )
        .filter("line_no - lines_before BETWEEN 1 AND line_count")
        .select("list_id", "line_no", "file", "value")
    )
    return lines_with_source.unionByName(
        failed_lists.selectExpr(
            "list_id", "0L AS line_no", "file", "string(NULL) AS value"
        )
    )


def _explode_source_blocks(sources: DataFrame) -> DataFrame:
    """Explode each source into one row per ``block`` it spans. Add a join hint, as Spark cannot estimate the size."""
    first_block, last_block = (
        f"(lines_before + {line}) DIV {_BLOCK_LINES}" for line in ("1", "line_count")
    )
    source_spans = sources.selectExpr(
        "*", f"{last_block} - {first_block} + 1 AS blocks"
    )
    (estimated_bytes,) = source_spans.selectExpr(
        f"nvl(sum(blocks * (octet_length(file) + {_SOURCE_ROW_BYTES})), 0)"
    ).first()
    if estimated_bytes <= get_broadcast_threshold(sources.sparkSession):
        return broadcast(
            source_spans.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS block"
            )
        )
    expanded = expand_counts(source_spans, ["list_id", "lines_before"], "blocks")
    return expanded.selectExpr("*", f"{first_block} + position AS block").hint(
        "shuffle_hash"
    )
