"""Root directory and trigger configuration shared by all streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemill.arguments import PathLike, require_path
from linemill.session import temporary_settings, get_unset_settings
from linemill.sources.filesystem import Location

# Renames are already atomic on mounted file systems, where Spark's default manager spawns several processes per rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamingJob:
    """Base class for streaming jobs that store their tables and checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.root = Location(spark, require_path(path, "job path"))

    def _start(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        default_settings = _MOUNTED_FOLDER_SETTINGS if self.root.is_mounted else {}
        with temporary_settings(
            self.spark, get_unset_settings(self.spark, default_settings)
        ):
            return (
                writer.option("checkpointLocation", (self.root / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )
