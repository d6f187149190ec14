"""Bucketize rows by binary search over a short, sorted list of literal bounds, without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linemill.functions.literals import sql_array
from linemill.functions.ordering import (
    record_key,
    record_key_array,
    record_order,
    text_key,
)

MIN_RECORD_NUMBER = -(2**63)

# SQL expression for the approximate size of a record in a text file, in bytes.
RECORD_BYTES = "octet_length(text) + 12"

# Approximate cap on the total size of the bounds, which are embedded in the query plan as a literal.
_MOST_BOUND_BYTES = 8 << 20


def bucketize_numbers(
    df: DataFrame, column: str, bounds: Sequence[int], name: str
) -> DataFrame:
    """Add a bucket index: the number of ``bounds`` less than or equal to the integer ``column``."""
    return _bisect(df, column, expr(sql_array(bounds, "BIGINT")), len(bounds), name)


def bucketize_records(
    df: DataFrame, column: str, bounds: Sequence[tuple[int, str]], name: str
) -> DataFrame:
    """Add a bucket index: the number of ``(number, text)`` bounds less than or equal to the record key ``column``."""
    return _bisect(df, column, record_key_array(bounds), len(bounds), name)


def sample_key_bounds(
    records: DataFrame,
    ranges: int,
    total: int,
    weight: str = "1",
    draws_per_range: int = 100,
) -> list[tuple[int, str]]:
    """Sample fewer than ``ranges`` sorted keys that split records evenly by ``weight``, which sums to about ``total``.

    The bounds only affect load balancing, never results. Each bound's text is truncated to roughly the shortest prefix
    that distinguishes it from the previous sampled record, however long their common prefix, so it need not be an
    actual record. If the bounds still exceed the size limit, they are downsampled evenly.
    """
    if ranges < 2:
        return []
    sampled = records.filter(
        f"rand(0) * {max(1, total)} < {ranges * draws_per_range}D * ({weight})"
    )
    window = f"OVER (ORDER BY {text_key()}, number)"
    ranked = sampled.selectExpr(
        "number",
        "text",
        f"lag(text) {window} AS before",
        f"ntile({ranges}) {window} AS key_range",
    )
    split_points = ranked.selectExpr(
        "*", f"key_range > lag(key_range) {window} AS is_cut"
    ).filter("is_cut")
    lengths = "transform(sequence(0, 30), bit -> shiftleft(1, bit))"
    truncated = split_points.selectExpr(
        "key_range",
        f"IF(text = before, number, {MIN_RECORD_NUMBER}) AS number",
        f"nvl(left(text, array_min(filter({lengths}, size -> left(text, size) != left(before, size)))), text) AS text",
    )
    with_step = truncated.selectExpr(
        "*", f"sum(octet_length(text)) OVER () DIV {_MOST_BOUND_BYTES} + 1 AS step"
    )
    bound_rows = (
        with_step.filter("key_range % step = 0").select("number", "text").collect()
    )
    return sorted(set(map(tuple, bound_rows)), key=record_order)


def with_key_range(records: DataFrame, bounds: Sequence[tuple[int, str]]) -> DataFrame:
    """Add ``key_range``: the number of ``bounds`` less than or equal to each record's key."""
    return bucketize_records(
        records.selectExpr("*", f"{record_key()} AS _key"), "_key", bounds, "key_range"
    ).drop("_key")


def _bisect(
    df: DataFrame, column: str, bounds: Column, length: int, name: str
) -> DataFrame:
    """Unroll a binary search into one column per step, so that Spark uses codegen instead of interpreting a loop."""
    steps = [1 << bit for bit in reversed(range(length.bit_length()))]
    step_exprs = [
        f"_at{i} + IF(get(_bounds, _at{i} + {step - 1}) <= {column}, {step}, 0) AS _at{i + 1}"
        for i, step in enumerate(steps)
    ]
    # Without this explode, Spark would decode the bounds again for every row of an in-memory table.
    searched = (
        df.selectExpr("*", "explode(array(0)) AS _at0")
        .withColumn("_bounds", bounds)
        .selectExpr("*", *step_exprs)
    )
    temp_cols = ["_bounds", *(f"_at{i}" for i in range(len(steps) + 1))]
    # Exploding the single result blocks predicate pushdown, which would inline every search step into a later filter.
    return searched.selectExpr(
        f"* EXCEPT ({', '.join(temp_cols)})",
        f"explode(array({temp_cols[-1]})) AS {name}",
    )
