"""Streaming jobs that track line-by-line file uploads and sort each upload as soon as it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from linemill.arguments import PathLike
from linemill.jobs.sort import write_sorted_groups
from linemill.operators.joins import skew_aware_join
from linemill.operators.records import valid_records
from linemill.operators.uploads import STATUS_SCHEMA
from linemill.sources.block_table import make_key_filter
from linemill.sources.keyed_table import KeyedTable, keep_latest_per_key
from linemill.sources.text import read_outputs
from linemill.sources.versions import VersionStore
from linemill.sources.workspace import checkpoint
from linemill.streaming.feed import LINE_KEY, ArrivalTracker
from linemill.streaming.job import StreamingJob

_LINE_SCHEMA = "upload_id BIGINT, line_no BIGINT, value STRING"
_STAGING_INDEX_SCHEMA = (
    "upload_id BIGINT, pile BIGINT, line_count BIGINT, pile_lines BIGINT"
)


class UploadTracker(StreamingJob):
    """Maintains a per-upload status table. Each micro-batch recomputes only the affected blocks of lines."""

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self._arrivals = ArrivalTracker(spark, self.root)
        # An upload's line count never decreases, so the row with the highest count is the latest.
        keep_latest = keep_latest_per_key(["upload_id"], ["line_count"])
        self._status = KeyedTable(
            spark, self.root / "status", STATUS_SCHEMA, ["upload_id"], keep_latest
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(feed.writeStream.foreachBatch(self._take_batch), interval)

    def _take_batch(self, lines: DataFrame, batch_id: int) -> None:
        self._arrivals.note(lines, batch_id)
        self._status.upsert(self._arrivals.status_after(batch_id), batch_id)

    def status(self) -> DataFrame:
        """Return each upload's distinct line count, end line, missing line count, first missing line and status."""
        return self._status.read()


class UploadSorter(UploadTracker):
    """Tracks uploads and writes each one's sorted text exactly once, in the micro-batch that completes it.

    Each batch's lines are written to a staging segment (``pile``), and a staging index (``holdings``) maps
    unfinished uploads to the segments containing their lines. A finished upload is read from only those segments.
    Once at least half of a segment is published, the rest is compacted into a new segment and the old one is
    never read again.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self._piles = VersionStore(spark, self.root / "piles")
        self._holdings = VersionStore(spark, self.root / "holdings")
        self._sorted = VersionStore(spark, self.root / "sorted")

    def _take_batch(self, lines: DataFrame, batch_id: int) -> None:
        if self._holdings.folder(batch_id).is_complete():
            return
        super()._take_batch(lines, batch_id)
        finished = self._status.change(batch_id).filter("status = 'finished'")
        previous_status = self._status.read(
            before=batch_id, narrow=make_key_filter(finished, ["upload_id"])
        )
        published_flags = previous_status.selectExpr(
            "upload_id", "status = 'finished' AS is_published"
        )
        finished = checkpoint(
            finished.select("upload_id", "end_line").join(
                published_flags, "upload_id", "left"
            )
        )
        ready_uploads = finished.filter("is_published IS NOT TRUE").drop("is_published")

        new_lines = skew_aware_join(
            lines.select(*LINE_KEY, "value"),
            finished.filter("is_published"),
            ["upload_id"],
            "anti",
        )
        staging_index = self._holdings.read(
            _STAGING_INDEX_SCHEMA, [batch_id - 1] if batch_id else []
        )
        staging_index = checkpoint(
            staging_index.union(self._pile_up(new_lines, 2 * batch_id)).join(
                ready_uploads, "upload_id", "left"
            )
        )
        segments_to_compact = self._publish(ready_uploads, staging_index, batch_id)

        pending = staging_index.filter("end_line IS NULL").drop("end_line")
        if segments_to_compact:
            remaining_lines = skew_aware_join(
                self._piles.read(_LINE_SCHEMA, segments_to_compact),
                pending,
                ["upload_id"],
                "semi",
            )
            pending = pending.filter(~pending["pile"].isin(segments_to_compact)).union(
                self._pile_up(remaining_lines, 2 * batch_id + 1)
            )
        self._holdings.write(pending.hint("rebalance"), batch_id)
        self._holdings.forget_before(batch_id)
        self._piles.forget(segments_to_compact)

    def _pile_up(self, lines: DataFrame, segment_id: int) -> DataFrame:
        """Write lines to a staging segment and return its staging index entries."""
        self._piles.write(lines, segment_id)
        staged_lines = self._piles.read(_LINE_SCHEMA, [segment_id])
        index_exprs = (
            f"{segment_id}L AS pile",
            "count AS line_count",
            f"{staged_lines.count()}L AS pile_lines",
        )
        return (
            staged_lines.groupBy("upload_id")
            .count()
            .selectExpr("upload_id", *index_exprs)
        )

    def _publish(
        self, ready_uploads: DataFrame, staging_index: DataFrame, batch_id: int
    ) -> list[int]:
        """Write the ready uploads' sorted text and return the IDs of their segments that are at most half pending."""
        needs_compaction = "2 * sum(IF(end_line IS NULL, line_count, 0)) <= max(pile_lines) AS is_spent"
        segments = (
            staging_index.groupBy("pile")
            .agg(count("end_line").alias("due"), expr(needs_compaction))
            .filter("due > 0")
            .collect()
        )
        if segments:
            lines = self._piles.read(
                _LINE_SCHEMA, [segment["pile"] for segment in segments]
            )
            ready_lines = skew_aware_join(lines, ready_uploads, ["upload_id"]).filter(
                "line_no <= end_line"
            )
            if not self._sorted.folder(batch_id).is_complete():
                with self._sorted.publishing(batch_id) as folder:
                    write_sorted_groups(
                        valid_records(ready_lines).distinct(),
                        folder,
                        "upload_id",
                        group_count=ready_uploads.count(),
                    )
        return [segment["pile"] for segment in segments if segment["is_spent"]]

    def sorted_lines(self) -> DataFrame:
        """Return ``upload_id``, ``line_no`` and ``value`` for all published lines."""
        folders = [self._sorted.folder(version) for version in self._sorted.numbers()]
        return read_outputs(self.spark, folders, {"upload_id": "BIGINT"})
