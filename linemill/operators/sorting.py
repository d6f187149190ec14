"""Distributed sorting with a single shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.functions.ordering import key_to_text, text_key
from linemill.operators.plan_facts import has_repeatable_order, estimate_num_partitions
from linemill.session import MAX_PARTITIONS


def sort_rows(
    df: DataFrame, columns: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Sort by ``columns`` in ascending order, both within and across partitions."""
    return _range_partition(df, columns, partitions).sortWithinPartitions(*columns)


def _range_partition(
    df: DataFrame, columns: Sequence[str], partitions: int | None
) -> DataFrame:
    """Range-partition with balanced row counts. This differs from ``orderBy`` in two ways.

    It breaks ties by source position, so duplicates can span partitions instead of skewing one task.
    That position must be deterministic across task retries, or rows could be lost or duplicated.

    It also sets an explicit partition count. Otherwise Spark would coalesce partitions by compressed
    size, putting the duplicates, which compress to almost nothing, back in one partition.
    """
    origin_expr = (
        "shiftright(monotonically_increasing_id(), 6)"
        if has_repeatable_order(df)
        else "spark_partition_id()"
    )
    num_partitions = min(MAX_PARTITIONS, partitions or estimate_num_partitions(df))
    return (
        df.selectExpr("*", f"{origin_expr} AS _origin")
        .repartitionByRange(num_partitions, *columns, "_origin")
        .drop("_origin")
    )


def _sort_each_partition(keyed: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Presort each partition by number, which uses Spark's radix sort, then sort by the full key.

    Rows with the same text enter the second sort already in order and need few comparisons. With
    many duplicate texts, both sorts together take a quarter of the time of the second alone. The
    counter only prevents the optimizer from eliminating the first sort as redundant.
    """
    presorted = keyed.sortWithinPartitions("number").selectExpr(
        "*", "monotonically_increasing_id() AS _counter"
    )
    return presorted.sortWithinPartitions("text", "number", *ties, "_counter").drop(
        "_counter"
    )


def _apply_with_sort_key(
    records: DataFrame, order: str, sort_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    keyed = records.withColumn("text", expr(text_key("text", order)))
    return sort_func(keyed).withColumn("text", expr(key_to_text("text", order)))


def sort_records(
    records: DataFrame,
    order: str = "utf16",
    *,
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Sort records by text, then number, preserving duplicates and all other columns.

    ``order`` is ``"utf16"`` (code units) or ``"utf8"`` (bytes). The ``by`` columns are leading
    sort keys, and the ``ties`` columns break ties between equal records.
    """
    columns = [*by, "text", "number", *ties]
    if by:
        return _apply_with_sort_key(
            records, order, lambda keyed: sort_rows(keyed, columns, partitions)
        )
    return _apply_with_sort_key(
        records,
        order,
        lambda keyed: _sort_each_partition(
            _range_partition(keyed, columns, partitions), ties
        ),
    )


def sort_within_shards(
    records: DataFrame, shard_col: str | None = None, order: str = "utf16"
) -> DataFrame:
    """Sort each shard independently, producing runs that can be merged later.

    Without ``shard_col`` the shards are the existing partitions, and nothing is shuffled. With it,
    a large shard is spread over consecutive partitions, so a write partitioned by that column
    gives each shard a directory whose records are sorted when read in filename order.
    """
    if shard_col is None:
        return _apply_with_sort_key(records, order, _sort_each_partition)
    return sort_records(records, order, by=[shard_col])
