"""Executor-side folder access through Arrow file systems, and distributed file listing."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linemill.operators.plan_facts import drop_size_estimate

if TYPE_CHECKING:
    from linemill.sources.filesystem import Location

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Matches any component of a relative path that makes Spark's readers skip the file.
HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*(?![^/]))|\._COPYING_(?![^/])"
IS_VISIBLE = f"file NOT RLIKE r'{HIDDEN_PATH_PATTERN}'"

_SCHEMA = "file STRING, byte_count BIGINT, modified_at BIGINT"
_ROOTED_SCHEMA = f"root INT, {_SCHEMA}"
_ENTRIES_PER_BATCH = 10_000
# Subfolders are repartitioned across tasks down to this depth. Below it, a single task lists each subtree.
_FAN_OUT_LEVELS = 2


class TaskFolder(NamedTuple):
    """A serializable folder reference for use in Spark tasks."""

    uri: str

    @classmethod
    def at(cls, location: Location) -> TaskFolder:
        return cls.of(location.hadoop_path.toUri().toASCIIString())

    @classmethod
    def of(cls, hadoop_uri: str) -> TaskFolder:
        scheme, _, rest = hadoop_uri.partition(":")
        return cls(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    def open(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        return FileSystem.from_uri(self.uri)

    def is_reachable(self) -> bool:
        """Return whether Arrow supports this file system and the required libraries are available."""
        try:
            self.open()
        except (OSError, pa.ArrowException):
            return False
        return True


def list_files(location: Location, hidden_too: bool = False) -> DataFrame:
    """List the files a scan of the location reads, as ``file`` (relative path), ``byte_count`` and ``modified_at``.

    ``hidden_too`` also includes files a scan skips. Folders are distributed across tasks. Times are in nanoseconds.
    """
    if location.is_file():
        (file,) = location.walk()
        return location.spark.createDataFrame(
            [(file.name, file.byte_count, file.modified_at * 10**6)], _SCHEMA
        )
    return list_folders([location], hidden_too).drop("root")


def list_folders(folders: Sequence[Location], hidden_too: bool = False) -> DataFrame:
    """List multiple folders in one query plan, as in :func:`list_files`. ``root`` is the folder's 0-based index."""
    entries_df = _expand_subfolders(
        list_to_depth(folders, _FAN_OUT_LEVELS, hidden_too),
        folders,
        hidden_too,
        recursive=True,
    )
    return entries_df.filter("byte_count IS NOT NULL")


def list_to_depth(
    folders: Sequence[Location], depth: int, hidden_too: bool = False
) -> DataFrame:
    """List files down to ``depth`` and the subfolders at that depth (with null sizes), partitioned across tasks."""
    spark = folders[0].spark
    # Spark would otherwise estimate the listing's size from its few seed rows and broadcast it in joins.
    roots_df = drop_size_estimate(
        spark.range(0, len(folders), 1, 1).selectExpr("int(id) AS root")
    )
    entries_df = roots_df.selectExpr(
        "root", "'' AS file", "bigint(NULL) AS byte_count", "0L AS modified_at"
    )
    for _ in range(depth):
        entries_df = _expand_subfolders(
            entries_df, folders, hidden_too, recursive=False
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "root", "file"
        )
    return entries_df


def _expand_subfolders(
    entries_df: DataFrame,
    folders: Sequence[Location],
    hidden_too: bool,
    recursive: bool,
) -> DataFrame:
    """Replace each subfolder row with rows for its contents."""
    task_folders = [TaskFolder.at(folder) for folder in folders]

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cached = cache(TaskFolder.open)

        def iter_entries(root: int, file: str) -> Iterator[tuple]:
            file_system, base_path = open_cached(task_folders[root])
            for entry in file_system.get_file_info(
                FileSelector(f"{base_path}/{file}".rstrip("/"), recursive=recursive)
            ):
                if entry.type in (FileType.File, FileType.Directory):
                    yield root, entry.path.removeprefix(base_path).lstrip(
                        "/"
                    ), entry.size, entry.mtime_ns or 0

        for batch in batches:
            yield batch.drop_null()
            subfolders = (
                batch.select(["root", "file"])
                .filter(batch["byte_count"].is_null())
                .to_pylist()
            )
            child_entries = (
                entry for folder in subfolders for entry in iter_entries(**folder)
            )
            for chunk in batched(child_entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*chunk))), batch.schema)

    return entries_df.mapInArrow(expand_batches, _ROOTED_SCHEMA).filter(
        "true" if hidden_too else IS_VISIBLE
    )
