"""A streaming state store in which each batch reads and writes only the affected blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.filesystem import Location
from linemill.sources.keyed_table import KeyedTable, Transform, keep_latest_per_key
from linemill.sources.versions import VersionStore
from linemill.sources.workspace import checkpoint

BLOCK_KEY = ["upload_id", "block"]

_KEY_SCHEMA = "upload_id BIGINT, block BIGINT, version BIGINT"
_BATCHES_PER_CLEANUP = 4


class BlockTable:
    """Versioned table of rows grouped by ``upload_id`` and ``block``, with additional columns from ``schema``.

    Each batch writes the full contents of its blocks as a new version. An index, ``directory``, maps each
    block to its latest version and optional summary columns defined by ``summary_schema``.
    Reads skip versions that contain no requested block. Versions written by this instance are deleted
    soon after all their blocks are superseded.
    """

    def __init__(
        self, spark: SparkSession, root: Location, schema: str, summary_schema: str = ""
    ):
        self._schema = f"{_KEY_SCHEMA}, {schema}"
        self._contents = VersionStore(spark, root / "contents")
        entry_schema = ", ".join(filter(None, [_KEY_SCHEMA, summary_schema]))
        keep_latest = keep_latest_per_key(BLOCK_KEY, ["version"])
        self.directory = KeyedTable(
            spark, root / "directory", entry_schema, BLOCK_KEY, keep_latest
        )

    def read(self, blocks_df: DataFrame, before: int) -> DataFrame:
        """Return the given blocks' rows as they were prior to batch ``before``, so retries read the same snapshot."""
        if not before:
            return self._contents.read(self._schema, []).drop("version")
        entries_df = checkpoint(
            self.directory.read(before, narrow=make_key_filter(blocks_df, BLOCK_KEY))
        )
        versions = sorted(
            version for (version,) in entries_df.select("version").distinct().collect()
        )
        contents_df = self._contents.read(self._schema, versions)
        return contents_df.join(entries_df, [*BLOCK_KEY, "version"], "semi").drop(
            "version"
        )

    def write(self, df: DataFrame, batch_id: int, build_entries: Transform) -> None:
        """Write a batch. ``build_entries`` maps its rows to one index entry per replaced or emptied block."""
        version_expr = f"{batch_id}L AS version"
        self._contents.write(df.selectExpr("*", version_expr), batch_id)
        written_df = self._contents.read(self._schema, [batch_id]).drop("version")
        self.directory.upsert(
            build_entries(written_df).selectExpr("*", version_expr), batch_id
        )
        if (batch_id + 1) % _BATCHES_PER_CLEANUP == 0:
            # This batch may be retried, so retain the versions that the index referenced before it.
            referenced_versions = (
                self.directory.read(before=batch_id)
                .select("version")
                .distinct()
                .collect()
            )
            self._contents.forget(
                set(self._contents.numbers())
                - {batch_id, *(version for (version,) in referenced_versions)}
            )


def make_key_filter(lookup_df: DataFrame, key_cols: list[str]) -> Transform:
    """Build a semi-join filter on the keys of ``lookup_df``. An ``upload_id`` range lets Parquet skip older data."""
    min_id, max_id = lookup_df.selectExpr("min(upload_id)", "max(upload_id)").first()
    keys_df = lookup_df.select(key_cols).distinct()
    return lambda df: df.filter(df["upload_id"].between(min_id, max_id)).join(
        keys_df, key_cols, "semi"
    )
