"""Measure the presortedness of files and find which need merging. No file has to fit in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.functions.ordering import record_key
from linemill.operators.joins import skew_aware_join
from linemill.operators.positions import (
    PRECEDING_ROWS_FRAME,
    SortedRows,
    with_preceding_aggregate,
)
from linemill.operators.sorting import sort_records, sort_rows
from linemill.sources.workspace import checkpoint


def presortedness_report(records: DataFrame) -> DataFrame:
    """Measure how far each ``file_id``, in ``line_no`` order, is from sorted.

    Reports its non-decreasing runs (``stretch_count``, ``longest_stretch``) and the displacement
    of its records under a stable sort (``moved_count``, ``max_shift``).

    Both sort keys start with ``file_id``, so a file covers the same global positions before and after
    sorting, and per-file positions are not needed. After the first sort only integers are shuffled.
    """
    in_record_order = sort_records(records, by=["file_id"], ties=["line_no"]).select(
        "file_id", "line_no"
    )
    ranked = SortedRows(in_record_order).numbered("goal")
    in_line_order = SortedRows(sort_rows(ranked, ["file_id", "line_no"]))
    # For n records, this limits groups to about sqrt(n) rows in both aggregation stages.
    block_size = max(math.isqrt(in_line_order.count), 1)
    return _merge_block_summaries(
        _summarise_blocks(in_line_order.numbered("place"), block_size)
    )


def _summarise_blocks(positions: DataFrame, block_size: int) -> DataFrame:
    """Aggregate input (``place``) and sorted (``goal``) positions by block. A run starts where ``goal`` decreases."""
    block_window = "PARTITION BY file_id, block ORDER BY place"
    block_aggs = [
        "min(place) AS first_place",
        "count(*) AS records",
        "min_by(goal, place) AS first_goal",
        "max_by(goal, place) AS last_goal",
        "count(start) AS starts",
        "min(start) AS first_start",
        "max(start) AS last_start",
        "max(place - latest_start + 1) AS longest",
        "count_if(goal != place) AS moved",
        "max(abs(goal - place)) AS shift",
    ]
    return (
        positions.selectExpr(
            "file_id", "place", "goal", f"place DIV {block_size} AS block"
        )
        .selectExpr(
            "*", f"IF(goal < lag(goal) OVER ({block_window}), place, NULL) AS start"
        )
        .selectExpr(
            "*",
            f"max(start) OVER ({block_window} ROWS UNBOUNDED PRECEDING) AS latest_start",
        )
        .groupBy("file_id", "block")
        .agg(*map(expr, block_aggs))
    )


def _merge_block_summaries(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks by file. A block's first run starts at its boundary or continues from an earlier block."""
    file_window = "PARTITION BY file_id ORDER BY block"
    previous_run_start = f"max(coalesce(last_start, seam_start)) OVER ({file_window} {PRECEDING_ROWS_FRAME})"
    first_run_length = "coalesce(first_start, first_place + records) - opening_start"
    file_aggs = [
        "sum(records) AS record_count",
        "sum(starts) + count(seam_start) AS stretch_count",
        f"max(greatest(longest, {first_run_length})) AS longest_stretch",
        "sum(moved) AS moved_count",
        "max(shift) AS max_shift",
    ]
    return (
        blocks.selectExpr(
            "*",
            f"IF(first_goal > lag(last_goal) OVER ({file_window}), NULL, first_place) AS seam_start",
        )
        .selectExpr("*", f"coalesce(seam_start, {previous_run_start}) AS opening_start")
        .groupBy("file_id")
        .agg(*map(expr, file_aggs))
    )


def group_overlapping_runs(records: DataFrame) -> DataFrame:
    """Group the runs (``run_no``) of each ``merge_id`` whose key ranges overlap, directly or transitively.

    Only runs within a group need merging; the groups can be concatenated in ``group_no`` order. With
    runs sorted by minimum key, a run starts a new group if its minimum exceeds the maximum of all
    preceding runs, which avoids pairwise comparisons.
    """
    run_aggs = [
        f"min({record_key()}) AS low",
        f"max({record_key()}) AS high",
        "count(*) AS records",
    ]
    runs = records.groupBy("merge_id", "run_no").agg(*map(expr, run_aggs))
    with_running_max = with_preceding_aggregate(
        sort_rows(runs, ["merge_id", "low"]), "reach", "max", "high", ["merge_id"]
    )
    with_start_flags = with_running_max.selectExpr(
        "merge_id", "run_no", "records", "IF(low <= reach, 0, 1) AS opens"
    )
    numbered = with_preceding_aggregate(
        with_start_flags, "opened", "sum", "opens", ["merge_id"]
    )
    grouped = checkpoint(
        numbered.selectExpr(
            "merge_id", "run_no", "opened + opens AS group_no", "records"
        )
    )
    group_sizes = grouped.groupBy("merge_id", "group_no").agg(
        expr("count(*) AS group_runs"), expr("sum(records) AS group_records")
    )
    return skew_aware_join(grouped, group_sizes, ["merge_id", "group_no"]).select(
        "merge_id", "run_no", "group_no", "group_runs", "group_records"
    )
