"""Write lines whose order is already known, without sorting or shuffling them.

Tasks write lines to *spool* files in read order and emit *segment* metadata: the spool file and byte range of each
split. Only those few rows are joined and sorted to compute each segment's byte offset in the output. Part files are
named by that offset. A large segment becomes a part file via a rename, and small ones are concatenated into one.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linemill.functions.literals import sql_string
from linemill.session import compute_partition_count
from linemill.sources.blobs import (
    replacing_file,
    run_per_partition,
    iter_content_segments,
)
from linemill.sources.filesystem import CURRENT_RUN_PART_PREFIX, Location
from linemill.sources.listing import TaskFolder
from linemill.sources.workspace import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 32 << 20

_PIECE_SCHEMA = (
    "spool STRING, spool_offset BIGINT, byte_count BIGINT, line_count BIGINT"
)
_PIECES_PER_BATCH = 10_000
_COPY_BYTES = 4 << 20
_BYTES_PER_TASK = 1 << 30
# Estimated cost of opening a file, as the number of bytes that could be copied in the same time.
_OPEN_COST_BYTES = 1 << 20


def spool(
    lines_df: DataFrame,
    key: Sequence[str],
    folder: Location,
    line_sep: str,
    part_bytes: int,
) -> DataFrame:
    """Spool each ``value`` to the folder and return one segment per run of consecutive rows with the same key.

    A segment has the key columns (strings or ``BIGINT``), ``byte_count``, ``line_count``, and a spool file and offset.
    """
    task_folder = TaskFolder.at(folder)

    def write_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        file_system, spool_root = task_folder.open()
        groups = groupby(iter_content_segments(batches, key), lambda chunk: chunk.key)
        for first_group in groups:
            name, size = uuid.uuid4().hex, 0
            with file_system.open_output_stream(
                f"{spool_root}/{name}", compression=None
            ) as stream:
                for segment_key, chunks in chain([first_group], groups):
                    start, line_count = size, 0
                    for chunk in chunks:
                        size, line_count = (
                            size + stream.write(chunk.content),
                            line_count + chunk.row_count,
                        )
                    yield dict(
                        segment_key,
                        spool=name,
                        spool_offset=start,
                        byte_count=size - start,
                        line_count=line_count,
                    )
                    if size >= part_bytes:
                        break

    def spool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(rows))
            for rows in batched(write_segments(batches), _PIECES_PER_BATCH)
        )

    content_df = lines_df.selectExpr(
        *key, f"binary(concat(value, {sql_string(line_sep)})) AS content"
    )
    return checkpoint(
        content_df.mapInArrow(
            spool_partition,
            f"{lines_df.select(*key).schema.toNullable().toDDL()}, {_PIECE_SCHEMA}",
        )
    )


def splice(
    segments_df: DataFrame,
    spool_folder: Location,
    destination: Location,
    part_bytes: int,
) -> None:
    """Assemble part files of about ``part_bytes`` (or one larger segment) in new folders under the destination.

    Each segment also has its output ``folder`` (empty or ending in a slash), its ``offset`` in that output, and its
    total reference count, ``uses``. A row with a null spool adds no data but ensures its output has a part file.
    """
    source = TaskFolder.at(spool_folder)
    target = TaskFolder.at(destination)

    def write_parts(batches: Iterable[pa.RecordBatch]) -> None:
        (file_system, spool_root), (_, output_root) = source.open(), target.open()
        rows = (row for batch in batches for row in batch.to_pylist())
        for part, part_rows in groupby(rows, lambda row: row["part"]):
            # Part files are written atomically, so an existing one was completed by an earlier attempt of this task.
            if not file_system.get_file_info(f"{output_root}/{part}").is_file:
                _write_part_file(
                    file_system,
                    spool_root,
                    (row for row in part_rows if row["spool"]),
                    f"{output_root}/{part}",
                )

    is_large = f"byte_count >= {part_bytes}"
    part_offset = f"IF({is_large}, offset, offset - offset % {part_bytes})"
    assignments_df = segments_df.filter("spool IS NOT NULL OR offset = 0").selectExpr(
        f"concat(folder, '{CURRENT_RUN_PART_PREFIX}-', lpad({part_offset}, 19, '0'), '.txt') AS part",
        f"{is_large} AND uses = 1 AS may_move",
        *("offset", "spool", "spool_offset", "byte_count"),
    )
    spark = segments_df.sparkSession
    (cost_bytes,) = assignments_df.selectExpr(
        f"nvl(sum(IF(may_move, 0, nvl(byte_count, 0)) + {_OPEN_COST_BYTES}), 0)"
    ).first()
    partitioned_df = assignments_df.repartition(
        compute_partition_count(spark, cost_bytes, _BYTES_PER_TASK), "part"
    )
    run_per_partition(
        partitioned_df.sortWithinPartitions("part", "offset"), write_parts
    )


def _write_part_file(
    file_system: FileSystem, spool_root: str, segments: Iterator[dict], path: str
) -> None:
    first_segment = next(segments, None)
    if first_segment and first_segment["may_move"]:
        spool_path = f"{spool_root}/{first_segment['spool']}"
        if file_system.get_file_info(spool_path).size == first_segment["byte_count"]:
            file_system.create_dir(path.rpartition("/")[0])
            file_system.move(spool_path, path)
            return
    with replacing_file(file_system, path, drafts=spool_root) as stream:
        for segment in chain([first_segment] if first_segment else [], segments):
            end = segment["spool_offset"] + segment["byte_count"]
            with file_system.open_input_file(
                f"{spool_root}/{segment['spool']}"
            ) as file:
                for start in range(segment["spool_offset"], end, _COPY_BYTES):
                    stream.write(file.read_at(min(_COPY_BYTES, end - start), start))
