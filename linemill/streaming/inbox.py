"""Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linemill.arguments import PathLike
from linemill.session import set_defaults
from linemill.sources.files import get_listing_settings
from linemill.sources.filesystem import validate_input_path
from linemill.sources.text import DECODED_VALUE

DEFAULT_BATCH_BYTES = 64 << 30

# By default, Spark silently skips files whose timestamp is over a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def _make_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    set_defaults(spark, get_listing_settings(spark))
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
    )


def watch_table(
    spark: SparkSession,
    input_dir: PathLike,
    schema: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory, reading about ``batch_bytes`` per micro-batch."""
    return (
        _make_stream_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(validate_input_path(spark, input_dir).pattern)
    )


def watch_text(
    spark: SparkSession, input_dir: PathLike, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files in a directory. Each file is read once, so it must be delivered atomically."""
    return (
        _make_stream_reader(spark, batch_bytes)
        .text(validate_input_path(spark, input_dir).pattern)
        .selectExpr(DECODED_VALUE)
    )
