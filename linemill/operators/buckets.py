"""Partition skewed records into buckets by text prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.arguments import require_positive
from linemill.functions.literals import sql_string
from linemill.sources.workspace import checkpoint


def compute_prefix_buckets(
    records: DataFrame, parts: int = 64, max_length: int = 12
) -> DataFrame:
    """Split buckets until each holds at most ``1 / parts`` of the records or its prefix has ``max_length`` characters.

    An oversized bucket is split on the next character; records whose text equals the prefix
    form a closed bucket. Returns ``prefix``, ``is_closed``, ``record_count`` and ``text_count``.

    All prefix lengths are counted in one pass. Fewer than ``parts`` prefixes of each length can be
    oversized, so at most ``parts * max_length`` short strings are collected to the driver.
    """
    require_positive(parts=parts, max_length=max_length)
    sum_exprs = [
        expr("sum(record_count) AS record_count"),
        expr("sum(text_count) AS text_count"),
    ]
    stem_counts = checkpoint(
        records.groupBy("text")
        .agg(expr("count(*) AS record_count"))
        .selectExpr(
            f"left(text, {max_length}) AS stem", "record_count", "1L AS text_count"
        )
    )
    total = stem_counts.selectExpr("coalesce(sum(record_count), 0)").first()[0]
    oversized_buckets = (
        stem_counts.selectExpr(
            "*", f"explode(sequence(0, least(length(stem), {max_length - 1}))) AS depth"
        )
        .groupBy(expr("left(stem, depth) AS prefix"))
        .agg(sum_exprs[0])
        .filter(f"record_count > {-(-total // parts)}")
        .collect()
    )
    by_length: dict[int, list[str]] = {}
    for prefix, _ in oversized_buckets:
        by_length.setdefault(len(prefix), []).append(sql_string(prefix))
    depth_terms = [
        "0",
        *(
            f"int(left(stem, {length}) IN ({', '.join(prefixes)}))"
            for length, prefixes in by_length.items()
        ),
    ]
    return (
        stem_counts.selectExpr("*", f"{' + '.join(depth_terms)} AS depth")
        .groupBy(
            expr("left(stem, depth) AS prefix"),
            expr("depth > length(stem) AS is_closed"),
        )
        .agg(*sum_exprs)
    )
