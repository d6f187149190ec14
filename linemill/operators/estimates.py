"""Estimates for planning a sort. Each scans every record, but none shuffles the full dataset."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from linemill.arguments import require_positive
from linemill.functions.draws import DEFAULT_SEED, random_below
from linemill.operators.selection import select_quantile_records

_TEXT_COUNTERS = 1 << 14
_SKETCH_MERGE_PARTITIONS = 64


def sample_rows(
    df: DataFrame, fraction: float, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, based on the unique ``key_cols`` rather than the partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction!r}")
    scale = 1 << 53
    return df.filter(
        f"{random_below(scale, seed, 'sample', key_cols)} < {int(fraction * scale)}"
    )


def approx_split_keys(records: DataFrame, ranges: int = 64) -> DataFrame:
    """Return split points (``cut_no``, ``number``, ``text``) that divide the sorted records into roughly equal ranges.

    Split points use both text and number, so they can also divide a very frequent text. Ranks are computed over
    all records, so ranges differ in size only where a split point falls among duplicate records.
    """
    require_positive(ranges=ranges)
    split_points = select_quantile_records(records, ranges).filter(
        f"step > 0 AND step < {ranges}"
    )
    return split_points.selectExpr("step AS cut_no", "number", "text")


def approx_heavy_texts(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Find each ``text`` with at least ``share`` of the records, with its ``record_estimate`` and ``middle_number``.

    A first pass counts all records in a fixed number of buckets, by text hash. Only the few heavy-hitter
    candidates whose bucket reaches the threshold are then counted exactly.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, not {share!r}")
    hash_bucket = pmod(xxhash64("text"), _TEXT_COUNTERS)
    counts = dict(records.groupBy(hash_bucket).count().collect())
    min_count = math.ceil(Fraction(str(share)) * sum(counts.values()))
    candidates = records.filter(
        hash_bucket.isin(
            [bucket for bucket, count in counts.items() if count >= min_count]
        )
    )
    # The KLL sketch stores exact 64-bit values, whereas approx_percentile would round them to doubles.
    median_expr = "kll_sketch_get_quantile_bigint(kll_sketch_agg_bigint(number, 4000), 0.5) AS middle_number"
    text_stats = candidates.groupBy("text").agg(
        expr("count(*) AS record_estimate"), expr(median_expr)
    )
    return text_stats.filter(f"record_estimate >= {min_count}")


def approx_distinct_counts(
    records: DataFrame, group_col: str, overall_label: str = "all"
) -> DataFrame:
    """Return ``record_count`` and estimated ``distinct_texts`` and ``distinct_records``, per group and overall.

    The HyperLogLog sketches have a standard error of 0.8%. They are merged in two stages, so that
    no single task receives a sketch from every scan task.
    """
    sketches = (
        records.selectExpr(
            "*", f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS} AS _merger"
        )
        .groupBy(group_col, "_merger")
        .agg(
            expr("count(*) AS records"),
            expr("hll_sketch_agg(xxhash64(text), 14) AS texts"),
            expr("hll_sketch_agg(xxhash64(number, text), 14) AS pairs"),
        )
    )
    agg_exprs = [
        expr("coalesce(sum(records), 0) AS record_count"),
        expr("hll_sketch_estimate(hll_union_agg(texts, true)) AS distinct_texts"),
        expr("hll_sketch_estimate(hll_union_agg(pairs, true)) AS distinct_records"),
    ]
    return (
        sketches.groupBy(group_col)
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs).withColumn(group_col, lit(overall_label)))
    )
