"""Deduplicated ingestion and hourly data quality metrics for a feed of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemill.arguments import PathLike
from linemill.functions.clock import MICROS_PER_MINUTE, utc_hour
from linemill.functions.lines import malformed_reason, is_valid
from linemill.operators.records import RECORD_SCHEMA, valid_records
from linemill.sources.append_table import AppendTable
from linemill.sources.keyed_table import KeyedTable
from linemill.streaming.feed import LINE_KEY, ArrivalTracker
from linemill.streaming.job import StreamingJob

LATE_AFTER_MINUTES = 10

_LINE_KEY_SCHEMA = "upload_id BIGINT, line_no BIGINT"
_RECORDS_SCHEMA = f"{_LINE_KEY_SCHEMA}, {RECORD_SCHEMA}, sent_at TIMESTAMP"
_QUARANTINE_SCHEMA = (
    f"{_LINE_KEY_SCHEMA}, value STRING, sent_at TIMESTAMP, reason STRING"
)
_HOURLY_COUNTS_SCHEMA = (
    "hour_start TIMESTAMP, line_count BIGINT, malformed_count BIGINT, late_count BIGINT"
)


class RecordIngest(StreamingJob):
    """Writes each distinct line exactly once: valid lines to the records table, malformed lines to quarantine."""

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self._arrivals = ArrivalTracker(spark, self.root)
        self._records = AppendTable(spark, self.root / "records", _RECORDS_SCHEMA)
        self._quarantine = AppendTable(
            spark, self.root / "quarantine", _QUARANTINE_SCHEMA
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(
            feed_df.select(*LINE_KEY, "value", "sent_at").writeStream.foreachBatch(
                self._store
            ),
            interval,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self._arrivals.first_copies(batch_df, batch_id)
        self._records.append(valid_records(deduped_df), batch_id)
        malformed_df = deduped_df.selectExpr(
            "*", f"{malformed_reason('value')} AS reason"
        ).filter("reason IS NOT NULL")
        self._quarantine.append(malformed_df, batch_id)

    def records(self) -> DataFrame:
        return self._records.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("line_count", "malformed_count", "late_count")
    )
    return counts.groupBy("hour_start").agg(*sum_exprs)


class RejectRateTracker(StreamingJob):
    """Maintains counts of distinct malformed and late lines per UTC hour.

    Lines are bucketed by ``sent_at``, falling back to ``received_at`` when it is null. Late data
    always updates its hourly bucket, regardless of age.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self._arrivals = ArrivalTracker(spark, self.root)
        self._hours = KeyedTable(
            spark,
            self.root / "hours",
            _HOURLY_COUNTS_SCHEMA,
            ["hour_start"],
            _sum_by_hour,
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        delay_micros = "unix_micros(received_at) - unix_micros(sent_at)"
        flagged_df = feed_df.selectExpr(
            *LINE_KEY,
            f"{utc_hour('coalesce(sent_at, received_at)')} AS hour_start",
            "1L AS line_count",
            f"bigint(NOT {is_valid('value')}) AS malformed_count",
            f"IF({delay_micros} > {LATE_AFTER_MINUTES * MICROS_PER_MINUTE}, 1L, 0L) AS late_count",
        )
        return self._start(flagged_df.writeStream.foreachBatch(self._count), interval)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(self._arrivals.first_copies(batch_df, batch_id), batch_id)

    def hours(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "*", "malformed_count / line_count AS malformed_share"
        )
