"""Questions about the sorted order that need no sorted file."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.arguments import require_positive
from linemill.functions.lines import canonical_line
from linemill.functions.literals import sql_array
from linemill.functions.ordering import key_to_text, text_key
from linemill.operators.bisection import (
    bucketize_numbers,
    sample_key_bounds,
    with_key_range,
)
from linemill.operators.positions import SortedRows
from linemill.operators.sorting import sort_records, sort_rows
from linemill.sources.workspace import checkpoint

# How many tasks may each hand their best rows to the one task that picks the overall best.
_MAX_TOP_K_CANDIDATES = 20_000

# With this many key ranges, finding a hundred lines sorts a twentieth of the records.
_NARROW_RANGES = 2048


def count_record_occurrences(records: DataFrame) -> DataFrame:
    """Each distinct ``number`` and ``text`` with its ``copies``, which are added up before the shuffle."""
    return records.groupBy("number", "text").agg(expr("count(*) AS copies"))


def rank_records(records: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Sort records and add each one's position ``line_no``. The columns ``ties`` order equal records."""
    return SortedRows(sort_records(records, ties=ties)).numbered()


def head_and_tail(records: DataFrame, count: int = 100) -> DataFrame:
    """The ``count`` least and greatest records: ``side``, ``place`` from that end, and the line ``value``.

    Each task keeps only its own best ``count``, so nothing is sorted in full.
    """
    require_positive(count=count)
    keyed = records.selectExpr(f"{text_key()} AS key", "number").coalesce(
        _MAX_TOP_K_CANDIDATES
    )

    def end(side: str, direction: str) -> DataFrame:
        best = keyed.orderBy(["key", "number"], ascending=direction == "ASC").limit(
            count
        )
        return best.selectExpr(
            f"'{side}' AS side",
            f"bigint(row_number() OVER (ORDER BY key {direction}, number {direction})) AS place",
            f"{canonical_line('number', key_to_text('key'))} AS value",
        )

    return end("head", "ASC").unionByName(end("tail", "DESC"))


def select_records_in_spans(
    records: DataFrame, total: int, spans: Sequence[tuple[int, int]]
) -> DataFrame:
    """The records that a sort of all ``total`` would put in the given spans, in order and with their ``line_no``.

    A span is a first and a last line. Spans must ascend without overlapping. The records of many narrow key
    ranges are counted without a shuffle, and only the ranges that reach into a span are sorted.
    """
    records = records.select("number", "text")
    bounds = sample_key_bounds(
        records, min(_NARROW_RANGES, math.isqrt(total) + 1), total, draws_per_range=8
    )
    ranged = with_key_range(records, bounds)
    counts = dict(ranged.groupBy("key_range").count().collect())
    edges = [edge for first, last in spans for edge in (first, last + 1)]

    skipped_before, skipped, line = [], 0, 1
    for key_range in range(len(bounds) + 1):
        count = counts.get(key_range, 0)
        passed = bisect_right(edges, line)
        is_wanted = passed % 2 == 1 or passed < bisect_left(edges, line + count)
        skipped_before.append(skipped if is_wanted else None)
        skipped = skipped + (0 if is_wanted else count)
        line = line + count

    marked = ranged.selectExpr(
        "number", "text", f"{sql_array(skipped_before, 'BIGINT')}[key_range] AS skipped"
    )
    ranked = rank_records(checkpoint(marked.filter("skipped IS NOT NULL")))
    placed = ranked.selectExpr("line_no + skipped AS line_no", "number", "text")
    return (
        bucketize_numbers(placed, "line_no", edges, "passed")
        .filter("passed % 2 = 1")
        .drop("passed")
    )


def select_quantile_records(
    records: DataFrame, steps: int, total: int | None = None
) -> DataFrame:
    """The exact record at each ``step`` from 0 to ``steps`` of the way through the order, with its ``line_no``.

    Of n records, step s takes the one at s * n / steps, rounded up, and step 0 takes the first.
    """
    total = records.count() if total is None else total
    wanted = sorted({max(1, -(-step * total // steps)) for step in range(steps + 1)})
    first = f"IF(line_no = 1, 0, (line_no - 1) * {steps} DIV {max(total, 1)} + 1)"
    last = f"line_no * {steps} DIV {max(total, 1)}"
    found = select_records_in_spans(records, total, [(line, line) for line in wanted])
    return found.selectExpr(f"explode(sequence({first}, {last})) AS step", "*")


def select_percentile_records(records: DataFrame) -> DataFrame:
    """The exact record at each ``pct`` from 0 to 100, with its ``line_no``."""
    return select_quantile_records(records, 100).withColumnRenamed("step", "pct")


def build_text_index(records: DataFrame) -> DataFrame:
    """For each text, the block of positions that it takes in the sorted order, and the range of its numbers.

    Only the distinct texts are sorted. A text with very many records is first reduced by number,
    which spreads it over all tasks.
    """
    measures = [
        "sum(copies) AS record_count",
        "count(*) AS distinct_numbers",
        "min(number) AS min_number",
        "max(number) AS max_number",
    ]
    texts = (
        count_record_occurrences(records)
        .groupBy(expr(f"{text_key()} AS key"))
        .agg(*map(expr, measures))
    )
    return (
        SortedRows(sort_rows(texts, ["key"]), before="record_count")
        .with_totals_before()
        .selectExpr(
            f"{key_to_text('key')} AS text",
            "before + 1 AS first_line",
            "before + record_count AS last_line",
            "record_count",
            "distinct_numbers",
            "min_number",
            "max_number",
        )
    )
