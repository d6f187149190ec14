"""Path utilities for any file system Spark can access. Handles only paths and small metadata files, never data."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from linemill.arguments import PathLike, require_path, require_paths
from linemill.sources.listing import TaskFolder, list_files

SUCCESS_MARKER = "_SUCCESS"

# File name prefix for every data file the library writes. It is followed by an ID unique to the current process.
PART_PREFIX = "part-linemill"
CURRENT_RUN_PART_PREFIX = f"{PART_PREFIX}-{uuid.uuid4().hex[:12]}"

# Tags in hidden path names that identify in-progress output and replaced output, respectively.
NEW = "linemill-new-"
REPLACED = "linemill-replaced-"

# The following patterns match entire folder-relative paths and behave the same in Python and Java.

# Marker and checksum files, which contain no data.
MARKER_FILE_PATTERN = (
    r"(?:.*/)?(?:_(?:SUCCESS|VERIFIED|PUBLISHING|PUBLISHED|ATTEMPT_\d+)|\.[^/]*\.crc)"
)
# Uncommitted files left by an interrupted write.
UNCOMMITTED_FILE_PATTERN = (
    rf"(?:.*/)?(?:_temporary|\.spark-staging[^/]*|\.[^/]*{NEW}[^/]*)/.*"
)

_METADATA_FILE_PATTERN = r"_(?:job|parts|report|patch)\.json(?:\.draft)?"
# An output and its partitions and tables contain the above, the library's part and metadata files, and replaced output.
OUTPUT_FILE_PATTERN = (
    rf"(?:(?:_\w+|_ledger/\w+|\w+=[^/]*)/)*(?:{PART_PREFIX}-[^/]*|{_METADATA_FILE_PATTERN}|\.[^/]*{REPLACED}[^/]*/.*)"
    rf"|{MARKER_FILE_PATTERN}|{UNCOMMITTED_FILE_PATTERN}"
)
_TEXT_PART_PATTERN = r"part-\d[^/]*\.txt"

# Fetching a file status from Hadoop takes about 0.5 ms. Above this many files, a distributed listing is faster.
_MOST_FILES_WALKED = 500


class ContentSummary(NamedTuple):
    """Total size and file count of a location."""

    byte_count: int
    file_count: int


class StoredFile(NamedTuple):
    """Metadata for a file under a location. ``name`` is the path relative to that location."""

    name: str
    byte_count: int
    modified_at: int


class Location:
    """A file or folder. The path is literal: brackets and asterisks are not treated as wildcards."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        raw_path = self._hadoop_path(os.fspath(path))
        self.file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.file_system.makeQualified(raw_path)
        self.path: str = self.hadoop_path.toString()

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.hadoop_path.getParent().toString())

    @property
    def is_mounted(self) -> bool:
        """Whether the path is on a locally mounted file system rather than HDFS or an object store."""
        return self.path.startswith("file:")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped so that Spark's readers do not expand them."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def is_complete(self) -> bool:
        """Return whether a job has finished writing this folder."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        if not self.is_complete():
            (self / SUCCESS_MARKER).touch()

    def extent(self) -> ContentSummary:
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return ContentSummary(summary.getLength(), summary.getFileCount())

    def walk(self) -> Iterator[StoredFile]:
        """Recursively yield the files at this location in name order, including hidden files."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else ()
        )
        for name, status in sorted(
            (status.getPath().getName(), status) for status in statuses
        ):
            if status.isDirectory():
                yield from (
                    file._replace(name=f"{name}/{file.name}")
                    for file in (self / name).walk()
                )
            else:
                yield StoredFile(name, status.getLen(), status.getModificationTime())

    def count_files(self, limit: int) -> int:
        """Count the files in this folder, up to ``limit``. On a local file system, traversal stops at the limit."""
        if self.is_mounted:
            return sum(
                1
                for _ in islice(
                    _iter_local_files(self.hadoop_path.toUri().getPath()), limit
                )
            )
        return min(limit, self.extent().file_count)

    def files_unlike(self, pattern: str, limit: int = 1) -> list[str]:
        """Return the first ``limit`` relative file paths that do not match ``pattern``, including hidden files."""
        if should_distribute_listing([self]):
            files_df = list_files(self, hidden_too=True).select("file")
            unmatched_df = files_df.filter(
                ~files_df["file"].rlike(rf"(?s)\A(?:{pattern})\z")
            )
            return [name for (name,) in unmatched_df.orderBy("file").take(limit)]
        names = (file.name for file in self.walk())
        return list(
            islice(
                (name for name in names if not re.fullmatch(pattern, name, re.DOTALL)),
                limit,
            )
        )

    def fingerprint(self) -> str:
        """Return a hash that changes when any file at this location is added, removed, renamed or modified."""
        if should_distribute_listing([self]):
            hash_exprs = (f"bit_xor(xxhash64({seed}, *))" for seed in (0, 1))
            return str(
                tuple(
                    list_files(self, hidden_too=True)
                    .selectExpr("count(*)", *hash_exprs)
                    .first()
                )
            )
        digest = hashlib.sha256()
        for file in self.walk():
            digest.update(json.dumps(file).encode())
        return digest.hexdigest()

    def glob(self, suffix: str) -> list[str]:
        """Return the sorted paths that match this path followed by the glob pattern ``suffix``."""
        return sorted(status.getPath().toString() for status in self._matches(suffix))

    def file_sizes(self, suffix: str) -> dict[str, int]:
        """Return the size in bytes of each file matched by :meth:`glob`, in name order."""
        return dict(
            sorted(
                (status.getPath().toString(), status.getLen())
                for status in self._matches(suffix)
            )
        )

    def _matches(self, suffix: str) -> Iterable:
        return (
            self.file_system.globStatus(self._hadoop_path(self.pattern + suffix)) or ()
        )

    def overlaps(self, other: Location) -> bool:
        """Return whether the two locations are the same or one contains the other."""
        prefix = self._real_prefix()
        other_prefix = other._real_prefix()
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def _real_prefix(self) -> str:
        resolved_path = (
            os.path.realpath(self.path.removeprefix("file:"))
            if self.is_mounted
            else self.path
        )
        return resolved_path.rstrip("/") + "/"

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def touch(self) -> None:
        """Create an empty marker file."""
        self.file_system.create(self.hadoop_path, True).close()

    def write_json(self, payload: Any) -> None:
        """Write a small JSON file atomically."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, True)
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def head(self, byte_count: int) -> bytes:
        """Read up to ``byte_count`` bytes from the start of the file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readNBytes(byte_count))
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def _iter_local_files(folder: str) -> Iterator[str]:
    """Recursively yield the file paths in a local folder, skipping the checksum files that Hadoop hides."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _iter_local_files(entry.path)
            elif not (entry.name.startswith(".") and entry.name.endswith(".crc")):
                yield entry.path


def should_distribute_listing(locations: Sequence[Location]) -> bool:
    """Return whether the locations are executor-accessible folders with too many files to list on the driver."""
    if not all(
        location.file_system.isDirectory(location.hadoop_path) for location in locations
    ):
        return False
    cumulative_counts = accumulate(
        location.count_files(_MOST_FILES_WALKED + 1) for location in locations
    )
    exceeds_threshold = any(count > _MOST_FILES_WALKED for count in cumulative_counts)
    return exceeds_threshold and all(
        TaskFolder.at(location).is_reachable() for location in locations
    )


def validate_input_path(spark: SparkSession, path: PathLike) -> Location:
    """Check that a path can be read, raising ``ValueError`` or ``FileNotFoundError`` if not."""
    location = Location(spark, require_path(path, "input path"))
    if not location.exists():
        raise FileNotFoundError(f"input does not exist: {os.fspath(path)}")
    if location.name.startswith(("_", ".")) and location.is_file():
        raise ValueError(
            f"Spark would skip {os.fspath(path)}, because its name begins with '_' or '.'"
        )
    return location


def validate_input_paths(
    spark: SparkSession, paths: Iterable[PathLike]
) -> list[Location]:
    """Apply :func:`validate_input_path` to each path, preserving order."""
    return [
        validate_input_path(spark, path) for path in require_paths(paths, "input path")
    ]


def require_no_overlap(
    spark: SparkSession, path: PathLike, inputs: Iterable[PathLike]
) -> Location:
    """Check that an output path is not blank and neither contains nor is inside any of the ``inputs``."""
    location = Location(spark, require_path(path, "output path"))
    for input_path in require_paths(inputs, "input path"):
        if location.overlaps(Location(spark, input_path)):
            raise ValueError(
                f"output path {os.fspath(path)} overlaps input path {input_path}"
            )
    return location


def contains_data(location: Location) -> bool:
    """Return whether a location contains any files other than markers and uncommitted files."""
    return bool(
        location.files_unlike(f"{MARKER_FILE_PATTERN}|{UNCOMMITTED_FILE_PATTERN}")
    )


def is_written_by_current_run(location: Location) -> bool:
    """Return whether a location contains data and the current process wrote all of it."""
    current_run_pattern = f"(?:.*/)?(?:{CURRENT_RUN_PART_PREFIX}-[^/]*|{_METADATA_FILE_PATTERN})|{MARKER_FILE_PATTERN}"
    return not location.files_unlike(current_run_pattern) and contains_data(location)


def validate_output_path(
    spark: SparkSession, path: PathLike, inputs: Iterable[PathLike] = ()
) -> Location:
    """Check that writing to a path would overwrite only previous output.

    A write replaces the entire folder, so this rejects a path that overlaps any of the job's ``inputs``
    and a folder that contains, at any depth, a file the library did not write. The only exception is a
    plain text dataset of ``part-*.txt`` files.
    """
    location = require_no_overlap(spark, path, inputs)
    for name in (
        ()
        if location.is_file()
        else location.files_unlike(f"{OUTPUT_FILE_PATTERN}|{_TEXT_PART_PATTERN}")
    ):
        raise ValueError(
            f"output path {os.fspath(path)} holds {name}, which is not an earlier output"
        )
    return location
