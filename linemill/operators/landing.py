"""Enrich lines with the landing date of their source file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linemill.functions.clock import utc_day
from linemill.operators.joins import skew_aware_join

UNKNOWN_DAY = "unknown"


def with_landed_day(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``landed_day``, the UTC date of ``landed_at`` for each row's ``file_id``, or ``unknown`` if missing."""
    landed_days = files.selectExpr("file_id", f"{utc_day('landed_at')} AS landed_day")
    return skew_aware_join(df, landed_days, ["file_id"], "left").fillna(
        {"landed_day": UNKNOWN_DAY}
    )
