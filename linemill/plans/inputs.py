"""Readers for the valid records in the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.records import IS_VALID_RECORD, valid_records
from linemill.sources.tables import table


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the unsorted input files, with ``file_id`` and ``line_no``."""
    return valid_records(table(spark, data_dir, "raw_lines"))


def read_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the runs, with ``merge_id``, ``run_no`` and ``line_no``."""
    return valid_records(table(spark, data_dir, "run_lines"))


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed table's rows where ``number`` and ``text`` are both non-null, with ``shard_id``."""
    return table(spark, data_dir, "typed_records").filter(IS_VALID_RECORD)
