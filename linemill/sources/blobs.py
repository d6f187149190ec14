"""Write files with explicit names, which Spark's writers do not support. Tasks write Arrow buffers directly."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linemill.arguments import PathLike, require_path
from linemill.sources.filesystem import Location
from linemill.sources.listing import TaskFolder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ContentSegment(NamedTuple):
    """A run of consecutive rows with the same ``key``, and their concatenated ``content`` bytes."""

    key: dict
    row_count: int
    content: pa.Buffer


def iter_content_segments(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[ContentSegment]:
    """Split batches at key boundaries using vectorized operations. A key may span consecutive segments."""
    for batch in filter(len, batches):
        content = batch["content"].cast(pa.large_binary())
        _, offsets, data = content.buffers()
        key_changed = np.logical_or.reduce(
            [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key_cols]
        )
        row_bounds = np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
        byte_bounds = np.frombuffer(offsets, np.int64)[
            content.offset + row_bounds
        ].tolist()
        keys = batch.select(key_cols).take(row_bounds[:-1]).to_pylist()
        for key, row_count, start, end in zip(
            keys, np.diff(row_bounds).tolist(), byte_bounds, byte_bounds[1:]
        ):
            yield ContentSegment(
                key, row_count, data[start:end] if end > start else pa.py_buffer(b"")
            )


def run_per_partition(
    df: DataFrame, func: Callable[[Iterable[pa.RecordBatch]], None]
) -> None:
    """Run ``func`` on each partition. It must be idempotent because tasks can be retried."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        return iter(())

    df.mapInArrow(process_partition, "nothing INT").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def replacing_file(
    file_system: FileSystem, path: str, drafts: str | None = None
) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that replaces ``path`` on success, so partial writes are never visible.

    The temporary file is created in ``drafts``, or next to the target by default. A killed task leaves it there.
    """
    folder = path.rpartition("/")[0]
    temp_path = f"{drafts or folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        file_system.delete_file(temp_path)
        raise


def write_blobs(
    blobs: DataFrame, folder: PathLike, hidden_too: bool = False, head: bytes = b""
) -> None:
    """Write each row's ``content``, byte for byte, to the relative path ``name`` in a shared folder.

    Consecutive rows with the same name in a partition form one file, and every file is prefixed with ``head``.
    Hidden names, which Spark's readers skip, are rejected unless ``hidden_too`` is set.
    """
    target = Location(blobs.sparkSession, require_path(folder, "output path"))
    target.make_folder()
    task_folder = TaskFolder.at(target)
    rejected_prefixes = () if hidden_too else (".", "_")

    def write_files(batches: Iterable[pa.RecordBatch]) -> None:
        file_system, root = task_folder.open()
        for name, segments in groupby(
            iter_content_segments(batches, ["name"]),
            lambda segment: segment.key["name"],
        ):
            if "\0" in name or any(
                part in ("", ".", "..") or part.startswith(rejected_prefixes)
                for part in name.split("/")
            ):
                raise ValueError(f"not a plain relative path: {name}")
            with replacing_file(file_system, f"{root}/{name}") as stream:
                stream.write(head)
                for segment in segments:
                    stream.write(segment.content)

    run_per_partition(
        blobs.selectExpr("coalesce(name, '') AS name", "content"), write_files
    )
