"""Read large numbers of small text files.

Spark's reader tracks every file on the driver and launches a task per few dozen files. Here the listing is a DataFrame
and each task opens thousands of files. Lines are parsed the same way as in :mod:`linemill.sources.text`.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lead, lit

from linemill.functions.lines import BYTE_ORDER_MARK
from linemill.functions.literals import sql_string
from linemill.operators.plan_facts import drop_size_estimate
from linemill.session import compute_partition_count
from linemill.sources.filesystem import (
    ContentSummary,
    Location,
    should_distribute_listing,
)
from linemill.sources.listing import TaskFolder, list_folders
from linemill.sources.workspace import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_FILE_BYTES = 1 << 20
# Any large file in the input is distributed across tasks in splits of this size.
SPLIT_BYTES = 2 << 20

_TASK_BYTES = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 4 << 10
_PEEK_BYTES = 1 << 12
# Spark's reader decompresses files with these extensions.
_IS_COMPRESSED = r"_path RLIKE r'(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z'"


@dataclass(frozen=True)
class SmallFiles:
    """UTF-8 files listed as ``rows`` of ``_path``, ``byte_count`` and extra columns. ``extent`` is an upper bound."""

    rows: DataFrame
    extent: ContentSummary

    @classmethod
    def within(cls, folders: Sequence[Location]) -> SmallFiles | None:
        """List the files a scan reads, or return ``None`` to leave few, large or compressed files to Spark's reader."""
        if not should_distribute_listing(folders):
            return None
        roots_sql = ", ".join(sql_string(folder.path.rstrip("/")) for folder in folders)
        listing_df = list_folders(folders).selectExpr(
            f"concat(array({roots_sql})[root], '/', file) AS _path", "byte_count"
        )
        files = cls.of(checkpoint(listing_df))
        return (
            files
            if files
            and files.extent.byte_count <= files.extent.file_count * SMALL_FILE_BYTES
            else None
        )

    @classmethod
    def of(cls, listing_df: DataFrame) -> SmallFiles | None:
        """Create an instance from a materialized listing, or return ``None`` if any file is compressed."""
        agg_exprs = "nvl(sum(byte_count), 0)", "count(*)", f"bool_or({_IS_COMPRESSED})"
        byte_count, file_count, is_compressed = listing_df.selectExpr(
            *agg_exprs
        ).first()
        return (
            None
            if is_compressed
            else cls(
                drop_size_estimate(listing_df), ContentSummary(byte_count, file_count)
            )
        )

    def with_columns(self, *expressions: str) -> SmallFiles:
        return replace(self, rows=self.rows.selectExpr("*", *expressions))

    def among(self, keys_df: DataFrame) -> SmallFiles:
        """Filter the files with a semi join on all columns of ``keys_df``."""
        return replace(
            self, rows=checkpoint(self.rows.join(keys_df, keys_df.columns, "semi"))
        )

    def lines(self, carry: Sequence[str]) -> DataFrame:
        """Read each line as ``value`` with its file's ``carry`` columns, split ``_start`` and ``_row`` in the split."""
        return _explode_split_lines(self._read(self._splits(), [*carry, "_start"]))

    def numbered_lines(self, by: Sequence[str], keep_marks: bool = False) -> DataFrame:
        """Return the ``by`` columns, a 1-based ``line_no`` across each group's files in name order, and ``value``.

        The initial counting pass skips the last split of each group. Lines are never shuffled.
        With ``keep_marks``, a file's leading byte order mark (U+FEFF) is kept as part of its first line.
        """
        split_cols = [*by, "_path", "_start", "_end"]
        window = Window.partitionBy(*by).orderBy("_path", "_start")
        splits_df = self._splits().select(
            *split_cols, lead("_start").over(window).isNull().alias("_is_last")
        )
        non_final_df = self._read(
            splits_df.filter("NOT _is_last"), split_cols, keep_marks
        )
        counts_df = non_final_df.selectExpr(*split_cols, "size(_lines) AS _count")
        splits_df = counts_df.union(
            splits_df.filter("_is_last").selectExpr(*split_cols, "int(NULL)")
        )
        line_offset = F.sum("_count").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = checkpoint(
            splits_df.withColumn("_earlier", coalesce(line_offset, lit(0)))
        )
        checked_offset = """IF(_count != size(_lines),
            raise_error(concat('file changed while it was being read: ', _path)), _earlier) AS _earlier"""
        lines_df = self._read(
            offsets_df, [*by, "_path", "_count", "_earlier"], keep_marks
        ).selectExpr(*by, checked_offset, "_lines")
        return _explode_split_lines(lines_df).selectExpr(
            *by, "_earlier + _row + 1 AS line_no", "value"
        )

    def _splits(self) -> DataFrame:
        """Return one row per byte-range split. ``_end`` is null for the last split of each file."""
        start_expr = f"explode(sequence(0L, byte_count - 1, {SPLIT_BYTES}L)) AS _start"
        end_expr = f"IF(_start + {SPLIT_BYTES} < byte_count, _start + {SPLIT_BYTES}, NULL) AS _end"
        return (
            self.rows.filter("byte_count > 0")
            .selectExpr("*", start_expr)
            .selectExpr("*", end_expr)
        )

    def _read(
        self, splits_df: DataFrame, carry: Sequence[str], keep_marks: bool = False
    ) -> DataFrame:
        """Read each split, returning its ``carry`` columns and undecoded ``_lines``."""
        bom = b"" if keep_marks else BYTE_ORDER_MARK.encode()
        batch_bytes = SPLIT_BYTES

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            open_file = make_file_opener()
            for batch in batches:
                texts, buffered_bytes = [], 0
                split_ranges = zip(
                    *(batch[name].to_pylist() for name in ("_path", "_start", "_end"))
                )
                for read_count, (path, start, end) in enumerate(split_ranges, 1):
                    with open_file(path) as file:
                        texts.append(_read_split_text(file, start, end, bom))
                    buffered_bytes += len(texts[-1] or b"")
                    if buffered_bytes >= batch_bytes or read_count == len(batch):
                        lines = pc.split_pattern(
                            pa.array(texts, pa.binary()), b"\n"
                        ).fill_null([])
                        yield batch.select(carry)[
                            read_count - len(texts) : read_count
                        ].append_column("_lines", lines)
                        texts, buffered_bytes = [], 0

        cost_bytes = self.extent.byte_count + self.extent.file_count * _OPEN_COST_BYTES
        partitioned_df = splits_df.repartition(
            compute_partition_count(splits_df.sparkSession, cost_bytes, _TASK_BYTES),
            "_path",
            "_start",
        )
        schema = f"{splits_df.select(*carry).schema.toDDL()}, _lines ARRAY<BINARY>"
        return partitioned_df.sortWithinPartitions("_path", "_start").mapInArrow(
            read_splits, schema
        )


def _explode_split_lines(splits_df: DataFrame) -> DataFrame:
    lines_df = splits_df.selectExpr(
        "* EXCEPT (_lines)", "posexplode(_lines) AS (_at, _line)"
    )
    return lines_df.selectExpr(
        "* EXCEPT (_at, _line)",
        "bigint(_at) AS _row",
        "make_valid_utf8(string(_line)) AS value",
    )


def _read_split_text(
    file: pa.NativeFile, start: int, end: int | None, bom: bytes
) -> bytes | None:
    """Read a split as LF-separated lines, or ``None`` if empty. Split boundaries advance to the next line start."""
    dtype = np.dtype(np.uint8)
    aligned_start = find_next_line_start(file, dtype, start) if start else 0
    aligned_end = find_next_line_start(file, dtype, end) if end else file.size()
    text = file.read_at(aligned_end - aligned_start, aligned_start).removeprefix(
        b"" if start else bom
    )
    return (
        text.replace(b"\r\n", b"\n").replace(b"\r", b"\n").removesuffix(b"\n")
        if text
        else None
    )


def make_file_opener() -> Callable[[str], pa.NativeFile]:
    """Return a function that opens files by fully qualified path, caching one connection per file system."""
    open_cached = cache(lambda root_uri: TaskFolder.of(root_uri).open())

    def open_file(path: str) -> pa.NativeFile:
        root_uri = re.match("[^/]*(?://[^/]+)?/", path)[0]
        file_system, base_path = open_cached(root_uri)
        return file_system.open_input_file(
            f"{base_path.rstrip('/')}/{path.removeprefix(root_uri)}"
        )

    return open_file


def find_next_line_start(file: pa.NativeFile, dtype: np.dtype, position: int) -> int:
    """Return the offset just past the first line terminator at or after ``position``, or the file size if none."""
    for start in range(position, file.size(), _PEEK_BYTES):
        buffer = file.read_at(_PEEK_BYTES + dtype.itemsize, start)
        code_units = np.frombuffer(buffer, dtype, len(buffer) // dtype.itemsize)
        for index in np.flatnonzero(
            np.isin(code_units[: _PEEK_BYTES // dtype.itemsize], [ord("\r"), ord("\n")])
        )[:1].tolist():
            is_crlf = code_units[index : index + 2].tolist() == [ord("\r"), ord("\n")]
            return start + (index + 1 + is_crlf) * dtype.itemsize
    return file.size()
