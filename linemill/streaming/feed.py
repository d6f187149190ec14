"""Arrival tracking and deduplication for an at-least-once feed of uploaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.uploads import (
    LINE_BIT_MASK,
    LINE_WORD_INDEX,
    SUMMARY_SCHEMA,
    BITMAP_WORD_SCHEMA,
    build_arrival_bitmap,
    block_summaries,
    merge_bitmap_words,
    compute_upload_status,
)
from linemill.sources.block_table import BlockTable, make_key_filter
from linemill.sources.filesystem import Location
from linemill.sources.workspace import checkpoint

LINE_KEY = ["upload_id", "line_no"]


class ArrivalTracker:
    """Tracks received lines with one bit per line. State never expires, since duplicates can arrive at any time."""

    def __init__(self, spark: SparkSession, root: Location):
        self._words = BlockTable(
            spark, root / "arrivals", BITMAP_WORD_SCHEMA, SUMMARY_SCHEMA
        )

    def note(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's arrivals and return the previous bitmap words of the affected blocks."""
        bitmap_df = checkpoint(build_arrival_bitmap(lines_df))
        previous_df = self._words.read(bitmap_df, before=batch_id)
        self._words.write(
            merge_bitmap_words(previous_df.unionByName(bitmap_df)),
            batch_id,
            block_summaries,
        )
        return previous_df

    def first_copies(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's arrivals and return its lines, deduplicated within the batch and against earlier batches.

        Duplicates are combined map-side before the shuffle, so a heavily repeated line does not cause skew.
        """
        previous_df = self.note(
            lines_df.selectExpr(*LINE_KEY, "false AS is_last"), batch_id
        ).select("upload_id", "word", "bits")
        joined_df = (
            lines_df.distinct()
            .selectExpr("*", f"{LINE_WORD_INDEX} AS word")
            .join(previous_df, ["upload_id", "word"], "left")
        )
        return checkpoint(
            joined_df.filter(f"coalesce(bits, 0) & {LINE_BIT_MASK} = 0").select(
                lines_df.columns
            )
        )

    def status_after(self, batch_id: int) -> DataFrame:
        """Compute the status of each upload in the given batch from its block summaries."""
        directory = self._words.directory
        return compute_upload_status(
            directory.read(
                narrow=make_key_filter(directory.change(batch_id), ["upload_id"])
            )
        )
