"""Readers and writers for UTF-8 text datasets with one row per line.

Lines are terminated by LF, CR, CRLF or end of file. A leading byte-order mark (BOM) is stripped,
and invalid bytes are replaced with U+FFFD. A path can be a file or a directory. Within a
directory, files whose names start with ``_`` or ``.`` are treated as metadata and skipped.
"""

from __future__ import annotations

import copy
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike
from linemill.functions.lines import BYTE_ORDER_MARK, has_line_break
from linemill.functions.literals import sql_array, sql_string
from linemill.operators.joins import skew_aware_join
from linemill.session import compute_partition_count
from linemill.sources.commit import replacing
from linemill.sources.files import (
    PositionedRows,
    require_committed_output,
    partition_column_exprs,
    load,
    validate_overwrite_target,
    make_overwrite_writer,
    list_scanned_files,
    decode_path_sql,
)
from linemill.sources.filesystem import (
    CURRENT_RUN_PART_PREFIX,
    PART_PREFIX,
    ContentSummary,
    Location,
    validate_input_path,
    validate_input_paths,
)
from linemill.sources.small_files import SmallFiles
from linemill.sources.small_groups import are_many, write_small_groups
from linemill.sources.workspace import checkpoint

LINE_SEPARATORS = ("\n", "\r\n", "\r")

DECODED_VALUE = "make_valid_utf8(value) AS value"

_MANY_FILES = 100
_SMALL_FILE_BYTES = 64 << 10
_FILES_PER_TASK = 2_000
# Maximum size, in 64-bit words, of the Bloom filter used for file pruning. Below this cap it uses 32 bits per file.
_MAX_FILTER_WORDS = 1 << 17
# Maximum number of excluded file paths to inline in a query plan.
_MAX_NAMED_FILES = 10_000


def _open(locations: Sequence[Location]) -> DataFrame:
    return load(locations[0].spark.read.format("text"), locations)


def _placed(scan_df: DataFrame, locations: Sequence[Location]) -> PositionedRows:
    rows_df = scan_df.selectExpr(
        DECODED_VALUE,
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
        "_metadata.file_size AS _file_size",
        "monotonically_increasing_id() AS _row",
    )
    return PositionedRows(rows_df, locations)


def scan_lines(
    spark: SparkSession, path: PathLike, line_numbers: bool = False
) -> DataFrame:
    """Read a file or directory as ``value``, with an optional 1-based ``line_no`` across files in name order.

    Line numbering scans the data twice, so enable it only when order matters.
    """
    if line_numbers:
        return scan_numbered(spark, [path]).drop("source_idx")
    return scan_many(spark, [path])


def scan_many(spark: SparkSession, paths: Sequence[PathLike]) -> DataFrame:
    """Read all paths into an unordered ``value`` column. A file listed twice is read twice."""
    locations = validate_input_paths(spark, paths)
    if locations and _are_disjoint(locations):
        return _open(locations).selectExpr(DECODED_VALUE)
    return TextSourceList(spark, locations).lines()


def _are_disjoint(locations: Sequence[Location]) -> bool:
    prefixes = sorted(f"{location}/" for location in locations)
    return not any(
        current.startswith(previous) for previous, current in pairwise(prefixes)
    )


def scan_numbered(
    spark: SparkSession, paths: Sequence[PathLike], through: bool = False
) -> DataFrame:
    """Read lines as ``source_idx`` (0-based index into ``paths``), per-source ``line_no`` and ``value``.

    If ``through`` is set, numbering continues across paths. All paths share a single scan, so the
    query plan stays small regardless of the number of paths.
    """
    return (
        TextSourceList(spark, paths)
        .numbered(through)
        .select("source_idx", "line_no", "value")
    )


class TextSourceList:
    """An ordered list of files and directories, validated up front. A missing path raises ``FileNotFoundError``."""

    def __init__(self, spark: SparkSession, paths: Sequence[PathLike]):
        locations = validate_input_paths(spark, paths)
        empty_df = spark.range(0).selectExpr(
            "'' AS value", "'' AS _file", "id AS _start", "id AS _row"
        )
        self._scan = _open(locations) if locations else None
        self._placed = (
            _placed(self._scan, locations)
            if locations
            else PositionedRows(empty_df, [])
        )
        source_paths = pa.array([location.path for location in locations], pa.string())
        sources = pa.table(
            {
                "_source": source_paths,
                "source_idx": pa.array(range(len(locations)), pa.int32()),
            }
        )
        self._sources = spark.createDataFrame(sources)

    def with_substitutes(
        self, files_df: DataFrame, lines_df: DataFrame
    ) -> TextSourceList:
        """Return a copy in which ``lines_df`` replaces the contents of each file whose ``_path`` is in ``files_df``.

        ``lines_df`` needs ``value``, ``_path``, ``_start`` (split offset) and ``_row`` (position in the split), and each
        split's rows must be contiguous. Up to ``_MAX_NAMED_FILES`` replaced files are pruned without being opened.
        Above that limit, they are excluded by an anti join, which requires a shuffle.
        """
        position_cols = ["_file", "_start", "_row"]
        locations = self._placed.locations
        path_literals = [
            sql_string(path)
            for (path,) in files_df.select("_path").take(_MAX_NAMED_FILES + 1)
        ]
        if not path_literals:
            return self
        if len(path_literals) <= _MAX_NAMED_FILES:
            is_unchanged = f"{decode_path_sql('_metadata.file_path')} NOT IN ({', '.join(path_literals)})"
            unchanged_df = _placed(self._scan.filter(is_unchanged), locations).rows
        else:
            scan_df = self._placed.rows.withColumn(
                "_path", expr(decode_path_sql("_file"))
            )
            unchanged_df = scan_df.join(
                files_df.hint("merge"), "_path", "anti"
            ).repartition("_file", "_start")
            unchanged_df = unchanged_df.sortWithinPartitions(position_cols)
        replacement_df = lines_df.selectExpr(
            "replace(_path, '%', '%25') AS _file", "_start", "_row", "value"
        )
        updated = copy.copy(self)
        updated._placed = PositionedRows(
            unchanged_df.select(*position_cols, "value").union(replacement_df),
            locations,
        )
        return updated

    def lines(self) -> DataFrame:
        """Return all lines as an unordered ``value`` column. A file listed twice is read twice."""
        return (
            self._placed.rows
            if _are_disjoint(self._placed.locations)
            else self.numbered()
        ).select("value")

    def split_lines(self) -> DataFrame:
        """Return each ``value`` with its split's ``_file`` and ``_start``, as scanned (once, even if listed twice)."""
        return self._placed.rows.select("_file", "_start", "value")

    def with_sources(self, splits_df: DataFrame) -> DataFrame:
        """Decode ``_file`` into ``_path`` and join each row to every ``source_idx`` whose path equals or contains it."""
        prefixes = "transform(sequence(1, size(split(_path, '/'))), depth -> substring_index(_path, '/', depth))"
        decoded_df = splits_df.withColumn("_path", expr(decode_path_sql("_file")))
        return decoded_df.selectExpr("*", f"explode({prefixes}) AS _source").join(
            self._sources, "_source"
        )

    def numbered(self, through: bool = False, carry: Sequence[str] = ()) -> DataFrame:
        """Return the :func:`scan_numbered` rows with their split columns and the per-split ``carry`` expressions."""
        splits_df = self.with_sources(self._placed.splits())
        partition_cols = [] if through else ["source_idx"]
        return self._placed.numbered(
            splits_df, partition_cols, ["source_idx", *carry], "source_idx, _path"
        )

    def is_numbered_in_place(self) -> bool:
        """Return whether there are few enough splits for :meth:`numbered` to avoid shuffling the lines."""
        return self._placed.has_few_splits()

    def in_order(self, num_partitions: int) -> DataFrame:
        """Return the numbered lines in global order, assigning partitions from the per-split row counts."""
        row_offset = "sum(_count) OVER (ORDER BY source_idx, _path, _start) - _count"
        lines_df = self.numbered(
            carry=[
                f"int(({row_offset}) / sum(_count) OVER () * {num_partitions}) AS _part"
            ]
        )
        partitioned_df = lines_df.repartitionById(num_partitions, "_part").select(
            "source_idx", "line_no", "value"
        )
        return partitioned_df.sortWithinPartitions("source_idx", "line_no")


def logical_file_path_sql(path_expr: str) -> str:
    """Build SQL that maps this library's part files to their parent directory and leaves other paths unchanged."""
    return f"regexp_replace({path_expr}, '/{PART_PREFIX}-[^/]*$', '')"


class TextFolder:
    """A directory of text files, each identified by its relative path in the ``file`` column.

    If ``join_parts`` is set, a subdirectory of this library's part files is treated as one logical file. Large
    numbers of small files are listed and read on the executors (:mod:`linemill.sources.small_files`).
    """

    def __init__(self, spark: SparkSession, path: PathLike, join_parts: bool = False):
        self._join_parts = join_parts
        self._location = validate_input_path(spark, path)
        self._folder = (
            self._location.parent if self._location.is_file() else self._location
        )
        small_files = SmallFiles.within([self._location])
        self._small = small_files and small_files.with_columns(
            f"{self._relative('_path')} AS file"
        )
        if not small_files:
            self._scan = _open([self._location])
            self._placed = _placed(self._scan, [self._location])

    @cached_property
    def extent(self) -> ContentSummary:
        return self._small.extent if self._small else self._location.extent()

    def _relative(self, path: str) -> str:
        file_expr = f"substr({path}, {len(self._folder.path.rstrip('/')) + 2})"
        return logical_file_path_sql(file_expr) if self._join_parts else file_expr

    def files(self) -> DataFrame:
        """List every ``file``, including empty files."""
        listing_df = self._small.rows if self._small else list_scanned_files(self._scan)
        files_df = listing_df.selectExpr(f"{self._relative('_path')} AS file")
        return files_df.distinct() if self._join_parts else files_df

    def narrowed(self, files_df: DataFrame) -> TextFolder:
        """Return a copy that prunes most files missing from the ``file`` column of ``files_df`` without opening them.

        Pruning uses a bounded-size Bloom filter, so the caller must still filter out false positives.
        """
        pruned = copy.copy(self)
        if self._small:
            pruned._small = self._small.among(files_df.select("file"))
            return pruned
        word_count = min(_MAX_FILTER_WORDS, len(self._scan._jdf.inputFiles()) // 2 + 1)

        def build_hash_exprs(file_expr: str) -> tuple[str, str]:
            return (
                f"pmod(xxhash64({file_expr}) >> 6, {word_count})",
                f"shiftleft(1L, int(xxhash64({file_expr}) & 63))",
            )

        word_index, bit_mask = build_hash_exprs("file")
        words_by_index = dict(
            files_df.groupBy(expr(word_index))
            .agg(expr(f"bit_or({bit_mask})"))
            .collect()
        )
        bitmap = sql_array(
            (words_by_index.get(index, 0) for index in range(word_count)), "BIGINT"
        )
        word_index, bit_mask = build_hash_exprs(
            self._relative(decode_path_sql("_metadata.file_path"))
        )
        pruned._placed = _placed(
            self._scan.filter(f"{bitmap}[{word_index}] & {bit_mask} != 0"),
            [self._location],
        )
        return pruned

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return ``file`` and ``value`` from :meth:`reusable_lines` for exactly the files listed in ``files_df``."""
        lines_df = self.narrowed(files_df).reusable_lines().drop("place")
        return (
            lines_df
            if self._small
            else skew_aware_join(lines_df, files_df.select("file"), ["file"], "semi")
        )

    def split_lines(self) -> DataFrame:
        """Return each ``value`` with its split's ``file`` and ``start``, as scanned."""
        return self.lines().selectExpr("file", "place._start AS start", "value")

    def lines(self) -> DataFrame:
        """Read ``file``, ``value`` and ``place`` (the line's sort key within its file) in a single pass."""
        if self._small:
            return self._small.lines(["file"]).selectExpr(
                "file", "struct(_start, _row) AS place", "value"
            )
        file_expr = self._relative(decode_path_sql("_file"))
        return self._placed.rows.selectExpr(
            f"{file_expr} AS file", "struct(_start, _row) AS place", "value"
        )

    def reusable_lines(self) -> DataFrame:
        """Return :meth:`lines`, optimized for jobs that make multiple passes.

        Spark spends far longer opening a small file than reading it, so a directory of many small files is read
        once and compacted into a checkpoint of a few large files.
        """
        summary = self.extent
        if (
            self._small
            or summary.file_count < _MANY_FILES
            or summary.byte_count > summary.file_count * _SMALL_FILE_BYTES
        ):
            return self.lines()
        return checkpoint(
            self.lines().coalesce(
                compute_partition_count(
                    self._location.spark, summary.file_count, _FILES_PER_TASK
                )
            )
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``file``, ``line_no`` (1-based within each file) and ``value``."""
        if self._small:
            return self._small.numbered_lines(["file"])
        splits_df = self._placed.splits().selectExpr(
            "*", f"{self._relative('_path')} AS file"
        )
        numbered_df = self._placed.numbered(splits_df, ["file"], ["file"])
        return numbered_df.select("file", "line_no", "value")


def write_lines(
    df: DataFrame, path: PathLike, line_sep: str = "\n", by: Sequence[str] = ()
) -> None:
    """Write ``value`` in the current row order as UTF-8 without a BOM, overwriting existing output.

    ``by`` partitions the output into ``name=value`` directories; the rows must then be sorted by
    those columns first. The output is created even if ``df`` is empty. A value that is null or contains
    CR or LF fails the job because it would not round-trip. The data is written only once, and existing
    output stays readable until the write completes (:mod:`linemill.sources.commit`).
    """
    validated_df = _validate_lines(df, line_sep, by)
    with replacing(validate_overwrite_target(df, path)) as output_dir:
        _write_text(validated_df, output_dir, line_sep, by)


def write_partitioned_lines(
    df: DataFrame, path: PathLike, partition_col: str, num_partitions: int
) -> None:
    """Write like :func:`write_lines`, partitioned by a column with about ``num_partitions`` distinct values.

    Partition values must not be null or empty. With many partitions, the tasks place the output files themselves.
    """
    validated_df = _validate_lines(df, "\n", [partition_col])
    with replacing(validate_overwrite_target(df, path)) as output_dir:
        if are_many(num_partitions, output_dir):
            write_small_groups(validated_df, output_dir, [partition_col])
        else:
            _write_text(validated_df, output_dir, "\n", [partition_col])


def replace_with_lines(
    df: DataFrame,
    target: Location,
    line_sep: str = "\n",
    by: Sequence[str] = (),
    keep_other_groups: bool = False,
) -> None:
    """Write like :func:`write_lines`, but in place. The caller must validate the target and tolerate losing it on failure.

    If ``keep_other_groups`` is set, only partitions present in ``df`` are overwritten, and only after all are written.
    """
    _write_text(
        _validate_lines(df, line_sep, by), target, line_sep, by, keep_other_groups
    )


def require_line_sep(line_sep: str) -> None:
    if line_sep not in LINE_SEPARATORS:
        raise ValueError(f"line_sep must be one of {LINE_SEPARATORS}, not {line_sep!r}")


def _validate_lines(df: DataFrame, line_sep: str, by: Sequence[str]) -> DataFrame:
    require_line_sep(line_sep)
    validation_expr = f"""IF(value IS NULL OR {has_line_break("value")},
        raise_error('a line must not be null or hold CR or LF'), value) AS value"""
    return df.selectExpr(*by, validation_expr)


def _write_text(
    df: DataFrame,
    target: Location,
    line_sep: str,
    by: Sequence[str],
    keep_other_groups: bool = False,
) -> None:
    make_overwrite_writer(df, by, keep_other_groups).text(target.path, lineSep=line_sep)


def write_empty_partitions(partitions_df: DataFrame, target: Location) -> None:
    """Overwrite each partition listed in ``partitions_df`` with a directory containing one empty file.

    Uses the CSV writer because it skips all-null rows, whereas the text writer emits a line separator for every row.
    """
    writer = make_overwrite_writer(
        partitions_df.selectExpr("*", "string(NULL) AS value"),
        partitions_df.columns,
        keep_other_groups=True,
    )
    writer.option("extension", "txt").csv(target.path)


def copy_parts(source: Location, target: Location) -> None:
    """Overwrite ``target`` with a split-by-split copy of the output at ``source``, without a shuffle.

    Tasks process splits out of order, so each split is written to a directory named after its position.
    These directories are then flattened from first to last, which keeps the copy ordered at every step.
    """
    split_key = "concat(_metadata.file_name, lpad(_metadata.file_block_start, 20, '0')) AS split"
    lines_df = _open([source]).selectExpr(
        split_key, "monotonically_increasing_id() AS row", "value"
    )
    replace_with_lines(
        lines_df.sortWithinPartitions("split", "row"), target, by=["split"]
    )
    for index, path in enumerate(target.glob("/split=*/part-*")):
        part_file = Location(target.spark, path)
        part_file.rename_to(target / f"{CURRENT_RUN_PART_PREFIX}-{index:09d}.txt")
        target.file_system.delete(part_file.parent.hadoop_path, False)


def read_partitioned_lines(
    spark: SparkSession, path: PathLike, by: Mapping[str, str]
) -> DataFrame:
    """Read an output's partition columns ``by`` (name to SQL type) and ``value`` in a single unordered pass."""
    scan_df = _open([require_committed_output(spark, path)])
    lines_df = scan_df.selectExpr(
        DECODED_VALUE, f"{decode_path_sql('_metadata.file_path')} AS _path"
    )
    return lines_df.selectExpr(*partition_column_exprs(by), "value")


def read_output(
    spark: SparkSession,
    path: PathLike,
    by: Mapping[str, str] | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read the output of :func:`write_lines` as its partition columns, ``line_no`` and ``value``.

    ``by`` maps partition columns to SQL types. If lines may start with U+FEFF, pass the ``line_sep``
    used for the write. Spark strips that character as a BOM at the start of a part file; the three
    missing bytes are detected from the file size and restored.
    """
    return read_outputs(spark, [path], by or {}, line_sep)


def read_outputs(
    spark: SparkSession,
    paths: Sequence[PathLike],
    by: Mapping[str, str],
    line_sep: str | None = None,
) -> DataFrame:
    """Read any number of outputs with disjoint partitions. See :func:`read_output`."""
    locations = [require_committed_output(spark, path) for path in paths]
    if not locations:
        partition_exprs = (
            f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in by.items()
        )
        return spark.range(0).selectExpr(
            *partition_exprs, "id AS line_no", "'' AS value"
        )
    if small_files := SmallFiles.within(locations):
        return small_files.with_columns(*partition_column_exprs(by)).numbered_lines(
            list(by), keep_marks=line_sep is not None
        )
    positioned = _placed(_open(locations), locations)
    if line_sep is None:
        return positioned.numbered_by_folder(positioned.splits(), by).select(
            *by, "line_no", "value"
        )
    splits_df = positioned.splits(
        f"sum(octet_length(value) + {len(line_sep)}) AS _read",
        "max(_file_size) AS _stored",
    )
    bom_stripped_expr = "_start = 0 AND _stored - sum(_read) OVER (PARTITION BY _file) = 3 AS _lost_mark"
    value_expr = f"IF(_lost_mark AND _row = _first, concat({sql_string(BYTE_ORDER_MARK)}, value), value) AS value"
    return positioned.numbered_by_folder(splits_df, by, [bom_stripped_expr]).selectExpr(
        *by, "line_no", value_expr
    )
