"""Versioned directories that are written sequentially and become visible only once committed.

Each holds a dataset snapshot or the output of one micro-batch. An interrupted job leaves at most
one uncommitted directory, which readers ignore and the next attempt overwrites.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike, require_path
from linemill.sources.files import load
from linemill.sources.filesystem import SUCCESS_MARKER, Location
from linemill.sources.parquet import write_table
from linemill.sources.workspace import ManagedFolder


class VersionStore:
    """Manages the ``version=<number>`` directories under a root. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = Location(spark, require_path(root, "dataset path"))
        self._made_here: dict[int, ManagedFolder] = {}

    def folder(self, version: int) -> Location:
        return self.root / f"version={version:010d}"

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = self.root.glob(f"/version=*/{SUCCESS_MARKER}")
        return [
            int(marker.rsplit("/", 2)[1].removeprefix("version=")) for marker in markers
        ]

    def latest(self) -> Location:
        """Return the directory of the latest committed version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"{self.root} has no complete version")
        return self.folder(versions[-1])

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    @contextmanager
    def publishing(self, version: int) -> Iterator[Location]:
        """Yield a version's directory for writing and commit it if the block exits without an error."""
        version_dir = self.folder(version)
        if not version_dir.exists():
            self._made_here[version] = ManagedFolder(self.spark, version_dir)
        yield version_dir
        version_dir.mark_complete()

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version. Committed versions are skipped, so replays are idempotent."""
        if not self.folder(version).is_complete():
            with self.publishing(version) as version_dir:
                write_table(df, version_dir)

    def read(self, schema: str, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given versions, defaulting to all committed versions."""
        versions = self.numbers() if versions is None else versions
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        return load(
            self.spark.read.format("parquet").schema(schema),
            [self.folder(version) for version in versions],
        )

    def forget(self, versions: Iterable[int]) -> None:
        """Delete the given versions if this instance created them. Versions from earlier runs are left intact."""
        for version in self._made_here.keys() & versions:
            self._made_here.pop(version).remove()

    def forget_before(self, min_version: int) -> None:
        self.forget([version for version in self._made_here if version < min_version])
