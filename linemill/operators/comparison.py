"""Compare datasets as multisets of records, ignoring order and formatting but counting duplicates."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.operators.joins import skew_aware_join
from linemill.sources.workspace import checkpoint


def diff_datasets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``(number, text)`` whose ``left_count`` and ``right_count`` differ, using one shuffle and no join."""
    combined = left.selectExpr("number", "text", "true AS is_left").unionByName(
        right.selectExpr("number", "text", "false AS is_left")
    )
    return (
        combined.groupBy("number", "text")
        .agg(
            expr("count_if(is_left) AS left_count"),
            expr("count_if(NOT is_left) AS right_count"),
        )
        .filter("left_count != right_count")
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find the files (``file_id``) that contain the same multiset of records as another file.

    Returns ``first_file_id`` (the group's lowest id), ``group_size`` and ``record_count``. Files are
    grouped by a sum of record hashes, and each group is then verified record by record. On a hash
    collision, all files are rehashed with a new seed, so the result is exact.
    """
    for seed in itertools.count():
        groups = checkpoint(_group_by_fingerprint(records, seed))
        if _all_members_equal(records, groups):
            return groups


def _record_hash(seed: int) -> str:
    return f"xxhash64({seed}, number, text)"


def _group_by_fingerprint(records: DataFrame, seed: int) -> DataFrame:
    fingerprint_cols = ["record_count", "first_sum", "second_sum"]
    files = checkpoint(
        records.groupBy("file_id").agg(
            expr("count(*) AS record_count"),
            expr(f"sum(CAST({_record_hash(2 * seed)} AS DECIMAL(28, 0))) AS first_sum"),
            expr(
                f"sum(CAST({_record_hash(2 * seed + 1)} AS DECIMAL(28, 0))) AS second_sum"
            ),
        )
    )
    groups = (
        files.groupBy(fingerprint_cols)
        .agg(expr("min(file_id) AS first_file_id"), expr("count(*) AS group_size"))
        .filter("group_size > 1")
    )
    return skew_aware_join(files, groups, fingerprint_cols).select(
        "file_id", "first_file_id", "group_size", "record_count"
    )


def _all_members_equal(records: DataFrame, groups: DataFrame) -> bool:
    members = groups.select("file_id", "first_file_id", "group_size")
    return (
        skew_aware_join(
            records.select("file_id", "number", "text"), members, ["file_id"]
        )
        .groupBy("first_file_id", "group_size", "number", "text", "file_id")
        .agg(expr("count(*) AS copies"))
        .groupBy("first_file_id", "group_size", "number", "text")
        .agg(expr("count(*) AS holders"), expr("max(copies) - min(copies) AS spread"))
        .filter("holders != group_size OR spread != 0")
        .isEmpty()
    )
