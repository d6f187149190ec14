"""Skew-aware joins that keep partitions balanced when a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from linemill.operators.plan_facts import is_broadcastable, estimate_num_partitions
from linemill.session import get_shuffle_partitions
from linemill.sources.workspace import checkpoint

MAX_BROADCAST_TEXT_BYTES = 64 << 20

_SAMPLE_FRACTION = 0.01
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_repeats: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed table with a smaller one, as ``inner``, ``left``, ``semi`` or ``anti``.

    The right side is broadcast if it is small enough. Otherwise each hot key is salted: its left
    rows are spread over tasks in proportion to its frequency, and its right rows are replicated
    to each. Set ``right_repeats`` for an inner join whose right side may have hot keys too.
    Hot keys are detected by sampling, which affects partition balance but never the result.
    """
    if how not in ("inner", "left", "semi", "anti") or (
        right_repeats and how != "inner"
    ):
        raise ValueError(f"cannot balance a join of kind {how!r}")
    if right_repeats:
        return _join_many_to_many(left, right, list(on))
    if is_broadcastable(right):
        return left.join(broadcast(right), list(on), how)
    if how in ("semi", "anti"):
        right = right.select(*on).distinct()
    return salted_join(left, right, on, how)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run the shuffle path of :func:`skew_aware_join`, for a right side known to be too large to broadcast."""
    # An explicit partition count stops Spark from coalescing a hot key's salted partitions.
    num_partitions = estimate_num_partitions(left)
    left, right = _salt_join_sides(left, right, on, _find_hot_keys(left, on), "_salt")
    return (
        left.repartition(num_partitions, *on, "_salt")
        .join(right.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling them.

    Only a Bloom filter of bounded size is broadcast. Its false positive rate grows with the number
    of keys, which costs time but cannot change the result of a later join.
    """
    flagged = with_bloom_filter_flag(rows, keys, on, "_is_possible")
    return flagged.filter("_is_possible").drop("_is_possible"), flagged.filter(
        "NOT _is_possible"
    ).drop("_is_possible")


def with_bloom_filter_flag(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column that flags possible matches for ``keys``. See :func:`split_by_bloom_filter`."""
    hash_expr = f"xxhash64({', '.join(on)})"
    word_expr = f"pmod({hash_expr} >> 12, {_BLOOM_FILTER_WORDS}) AS _word"
    mask = f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int({hash_expr} >> 6 & 63)))"
    bloom_filter = keys.groupBy(expr(word_expr)).agg(expr(f"bit_or({mask}) AS _bits"))
    probed = rows.selectExpr("*", word_expr).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return probed.selectExpr(
        "* EXCEPT (_word, _bits)", f"(coalesce(_bits, 0) & {mask}) = {mask} AS {name}"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with a bounded row count, unless its strings make it too large."""
    if "string" not in df.schema.simpleString():
        return broadcast(df)
    checkpointed = checkpoint(df)
    (byte_count,) = checkpointed.selectExpr(
        "coalesce(sum(octet_length(string(struct(*)))), 0)"
    ).first()
    return (
        broadcast(checkpointed)
        if byte_count <= MAX_BROADCAST_TEXT_BYTES
        else checkpointed.hint("merge")
    )


def _join_many_to_many(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many join, repartitioning even small inputs since a few rows may fan out to most of the output."""
    num_partitions = estimate_num_partitions(left)
    if is_broadcastable(right):
        matched = left.join(broadcast(right), on, "semi")
        return matched.repartition(num_partitions).join(broadcast(right), on)
    left_hot_keys = _find_hot_keys(left, on)
    right_hot_keys = _find_hot_keys(right, on)
    left, right = _salt_join_sides(left, right, on, left_hot_keys, "_left_salt")
    right, left = _salt_join_sides(right, left, on, right_hot_keys, "_right_salt")
    salt_cols = ["_left_salt", "_right_salt"]
    return (
        left.repartition(num_partitions, *on, *salt_cols)
        .join(right, [*on, *salt_cols])
        .drop(*salt_cols)
    )


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)}) AS _key_hash"


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``_key_hash`` and salt bucket count (``_ways``) of keys that would fill over half a partition.

    There can be only about two such keys per shuffle partition, so they are safe to broadcast.
    """
    counts = checkpoint(
        df.selectExpr(_key_hash(on))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    (sample_size,) = counts.selectExpr("coalesce(sum(count), 0)").first()
    threshold = max(2, sample_size // (2 * get_shuffle_partitions(df.sparkSession)))
    return counts.filter(f"count > {threshold}").selectExpr(
        "_key_hash", f"ceil(count / {threshold}) AS _ways"
    )


def _salt_join_sides(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    on: Sequence[str],
    hot: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = df.selectExpr("*", _key_hash(on)).join(
            broadcast(hot), "_key_hash", "left"
        )
        return with_bucket_counts.selectExpr(
            "* EXCEPT (_key_hash, _ways)", f"{salt_expr} AS {salt_col}"
        )

    return (
        with_salt(
            skewed_side,
            "IF(_ways IS NULL, 0, pmod(xxhash64(spark_partition_id(), *), _ways))",
        ),
        with_salt(replicated_side, "explode(sequence(0L, coalesce(_ways, 1) - 1))"),
    )
