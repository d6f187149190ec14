"""An append-only Parquet table that uses tiered compaction to keep the folder count low."""

from __future__ import annotations

from itertools import count, groupby, takewhile

from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike
from linemill.sources.versions import VersionStore


class AppendTable:
    """Append-only table that writes each batch to level 0 and compacts every ``fan_in`` folders into the next level.

    Folder ``n`` of level ``k`` holds the batches where ``batch_id // fan_in ** k == n``. Each row is
    rewritten once per level, and a reader opens at most ``fan_in`` folders per level. With the default,
    a million batches produce five levels. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, schema: str, fan_in: int = 16
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in!r}")
        self._levels = [VersionStore(spark, path)]
        self._schema = schema
        self._fan_in = fan_in

    def next_batch(self) -> int:
        return self._level(0).next_number()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows under a monotonically increasing batch ID. Retrying a batch ID is idempotent."""
        if batch_id >= self.next_batch():
            self._level(0).write(df, batch_id)
        level = 0
        while batch_id := batch_id // self._fan_in:
            self._merge(self._level(level), self._level(level + 1), before=batch_id)
            level += 1

    def read(self) -> DataFrame:
        """Return every appended row exactly once, even if a compaction was interrupted."""
        versions_by_level = list(
            takewhile(bool, (self._level(level).numbers() for level in count()))
        )
        df, batches_read = self._level(0).read(self._schema, []), 0
        for level in reversed(range(len(versions_by_level))):
            batches_per_folder = self._fan_in**level
            if unread := [
                version
                for version in versions_by_level[level]
                if version * batches_per_folder >= batches_read
            ]:
                df = df.union(self._level(level).read(self._schema, unread))
                batches_read = (unread[-1] + 1) * batches_per_folder
        return df

    def _merge(self, source: VersionStore, target: VersionStore, before: int) -> None:
        """Compact source folders into the target folders whose batch ranges are complete."""
        pending = range(target.next_number(), before)
        for target_version, source_versions in groupby(
            source.numbers() if pending else (), lambda version: version // self._fan_in
        ):
            if target_version in pending:
                target.write(
                    source.read(self._schema, list(source_versions)), target_version
                )
                # Retain the folders just compacted until the next compaction, as active readers may still need them.
                source.forget_before(target_version * self._fan_in)

    def _level(self, level: int) -> VersionStore:
        base_store = self._levels[0]
        while len(self._levels) <= level:
            batches_per_folder = self._fan_in ** len(self._levels)
            self._levels.append(
                VersionStore(
                    base_store.spark, base_store.root / f"merged-{batches_per_folder}"
                )
            )
        return self._levels[level]
