"""A merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike, require_path
from linemill.operators.joins import split_by_bloom_filter
from linemill.operators.plan_facts import is_broadcastable
from linemill.sources.filesystem import Location
from linemill.sources.versions import VersionStore

Transform = Callable[[DataFrame], DataFrame]


def keep_latest_per_key(key: Sequence[str], order_cols: Sequence[str]) -> Transform:
    """Return a transform that keeps the row with the greatest ``order_cols`` per key, using map-side aggregation."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*key, *order_cols)]
        latest_row = expr(
            f"max(struct({', '.join([*order_cols, *value_cols])})) AS _winner"
        )
        return (
            df.groupBy(*key)
            .agg(latest_row)
            .select(*key, "_winner.*")
            .select(df.columns)
        )

    return deduplicate


class KeyedTable:
    """A table stored as a snapshot plus subsequent versioned change sets, which are merged on read.

    An upsert writes only its own rows. After ``max_changes`` upserts, the change sets are compacted into
    a new snapshot to keep reads fast. ``combine`` reduces the rows for each key to a single row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: str,
        key: Sequence[str],
        combine: Transform,
        max_changes: int = 16,
    ):
        root = Location(spark, require_path(path, "table path"))
        self._snapshots = VersionStore(spark, root / "snapshots")
        self._changes = VersionStore(spark, root / "changes")
        self._schema = schema
        self._key = list(key)
        self._combine = combine
        self._max_changes = max_changes

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot of a new table. Keys must be unique."""
        if self._snapshots.numbers() or self._changes.numbers():
            raise FileExistsError(
                f"there is already a table beside {self._snapshots.root}"
            )
        self._snapshots.write(df, 0)

    def next_change(self) -> int:
        return max([self._changes.next_number(), *self._snapshots.numbers()])

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write a change set under a monotonically increasing ``version``. Repeating a version is a no-op."""
        snapshot_versions, change_versions = self._parts(before=version)
        if len(change_versions) >= self._max_changes:
            self._snapshots.write(self.read(before=version), version)
            # Retain the previous snapshot and its change sets for in-flight readers.
            self._snapshots.forget_before(max(snapshot_versions, default=0))
            self._changes.forget_before(max(snapshot_versions, default=0))
        self._changes.write(self._combine(df), version)

    def change(self, version: int) -> DataFrame:
        """Read the change set with the given version."""
        return self._changes.read(self._schema, [version])

    def read(
        self, before: int | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a version. ``narrow`` filters keys ahead of the merge."""
        snapshot_versions, change_versions = self._parts(before)
        snapshot_df = self._snapshots.read(self._schema, snapshot_versions)
        changes_df = self._changes.read(self._schema, change_versions)
        if narrow:
            return self._combine(narrow(snapshot_df.unionByName(changes_df)))
        if not change_versions:
            return snapshot_df
        if not snapshot_versions:
            return self._combine(changes_df)
        if is_broadcastable(changes_df.select(self._key)):
            return self._with_changes(snapshot_df, changes_df)
        # The joins require a shuffle, so use a Bloom filter to skip them for rows that are definitely unchanged.
        candidates_df, unchanged_df = split_by_bloom_filter(
            snapshot_df, changes_df, self._key
        )
        return unchanged_df.unionByName(self._with_changes(candidates_df, changes_df))

    def _with_changes(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(self._key)
        affected_df = snapshot_df.join(changed_keys_df, self._key, "semi").unionByName(
            changes_df
        )
        return snapshot_df.join(changed_keys_df, self._key, "anti").unionByName(
            self._combine(affected_df)
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the snapshot version (if any) and change versions to read. Snapshot n includes all changes below n."""
        limit = float("inf") if before is None else before
        snapshot_versions = [
            version for version in self._snapshots.numbers() if version <= limit
        ][-1:]
        return snapshot_versions, [
            v
            for v in self._changes.numbers()
            if max(snapshot_versions, default=0) <= v < limit
        ]
