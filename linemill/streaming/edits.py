"""Apply a stream of edits to a stored table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linemill.arguments import PathLike
from linemill.jobs.edits import LineTable
from linemill.streaming.job import StreamingJob


class EditApplier(StreamingJob):
    """Applies each micro-batch of edits to the :class:`LineTable` at the same path.

    Conflict resolution is independent of arrival order, so the stream is stateless.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self.table = LineTable(spark, path)

    def start(self, edits_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(
            edits_df.writeStream.foreachBatch(
                lambda batch_df, _: self.table.apply(batch_df)
            ),
            interval,
        )
