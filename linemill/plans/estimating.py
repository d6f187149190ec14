"""Approximate statistics and samples of the input, used to plan a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.sort import write_ranked
from linemill.operators import estimates
from linemill.operators.landing import with_landed_day
from linemill.operators.records import valid_records
from linemill.plans.inputs import read_raw_records
from linemill.sources.tables import table
from linemill.sources.workspace import make_temp_path

PREVIEW_FRACTION = 0.01


def approx_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 63 boundary keys for 64 balanced range partitions, splitting within a skewed text if needed."""
    return estimates.approx_split_keys(read_raw_records(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct texts and records per landing day and overall, to predict savings from deduplication."""
    dated_records = with_landed_day(
        read_raw_records(spark, data_dir), table(spark, data_dir, "input_files")
    )
    return estimates.approx_distinct_counts(dated_records, "landed_day")


def approx_heavy_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter texts (at least 1% of the input), with their record counts and median numbers."""
    return estimates.approx_heavy_texts(read_raw_records(spark, data_dir))


def sample_sorted_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sorted output using a deterministic 1% sample of the lines."""
    key_cols = ["file_id", "source_line_no"]
    lines = table(spark, data_dir, "raw_lines").withColumnRenamed(
        "line_no", "source_line_no"
    )
    sample = valid_records(estimates.sample_rows(lines, PREVIEW_FRACTION, key_cols))
    return write_ranked(
        sample, make_temp_path(spark, "sample_sorted_preview"), key_cols
    ).select(*key_cols, "line_no", "value")
