"""Row numbers and running totals over sorted rows, without a global window.

An unpartitioned window, or one over a group with a third of the rows, runs in a single task. Here
each sorted partition is a *chunk* that is processed independently, and only one summary per chunk
is propagated to later chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.literals import sql_array
from linemill.operators.joins import broadcast_if_small
from linemill.sources.workspace import checkpoint

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that combine the aggregate of preceding chunks with that of preceding rows in the chunk.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def checkpoint_sorted(sorted_df: DataFrame) -> DataFrame:
    """Checkpoint sorted rows with a partition ID ``_chunk`` and a row ID ``_row``, unless already done.

    Otherwise Spark would sample different partition bounds each time it recomputed the sort.
    """
    if "_chunk" in sorted_df.columns:
        return sorted_df
    return checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _chunk",
            "monotonically_increasing_id() AS _row",
        )
    )


class SortedRows:
    """Sorted rows, checkpointed once so that every consumer sees the same order.

    Each keyword argument maps a running total's name to the integer expression to sum, as in
    ``SortedRows(lines, byte_offset="octet_length(value) + 1")``. Only a few values per partition
    are collected to the driver, regardless of the row count.
    """

    def __init__(self, sorted_df: DataFrame, **weights: str):
        self.rows = checkpoint_sorted(sorted_df)
        self._weights = weights
        sum_exprs = [f"sum({weight}) AS {name}" for name, weight in weights.items()]
        aggregates = map(
            F.expr, ["min(_row) AS _first", "count(*) AS _count", *sum_exprs]
        )
        self._chunks = {
            row["_chunk"]: row
            for row in self.rows.groupBy("_chunk").agg(*aggregates).collect()
        }
        self._chunk_count = max(self._chunks, default=0) + 1
        self.count = self.total("_count")

    def _per_chunk(self, name: str) -> list[int]:
        return [
            self._chunks[chunk][name] if chunk in self._chunks else 0
            for chunk in range(self._chunk_count)
        ]

    def total(self, weight: str) -> int:
        """Return the sum of a named weight over all rows."""
        return sum(self._per_chunk(weight))

    def chunk_sizes(self) -> list[int]:
        """Return the number of rows in each chunk."""
        return self._per_chunk("_count")

    def chunk_start(self, weight: str) -> str:
        """Return SQL for the sum of a named weight over all chunks before the current row's chunk."""
        return f"{sql_array(accumulate(self._per_chunk(weight), initial=0), 'BIGINT')}[_chunk]"

    def line_no(self) -> str:
        """Return SQL for the 1-based global row number within ``rows``."""
        first_row = f"{sql_array(self._per_chunk('_first'), 'BIGINT')}[_chunk]"
        return f"{self.chunk_start('_count')} + (_row - {first_row}) + 1"

    def numbered(self, name: str = "line_no") -> DataFrame:
        """Return the rows in order with a 1-based row number, without a shuffle."""
        return self.rows.selectExpr(
            f"{self.line_no()} AS {name}", "* EXCEPT (_chunk, _row)"
        )

    def with_totals_before(self) -> DataFrame:
        """Return the rows with ``line_no``, ``_chunk`` and, under each weight's name, its sum over preceding rows."""
        weighted = self.rows.selectExpr(
            "*", *(f"{weight} AS {name}" for name, weight in self._weights.items())
        )
        window = f"PARTITION BY _chunk ORDER BY _row {PRECEDING_ROWS_FRAME}"
        total_exprs = [
            f"{self.chunk_start(name)} + coalesce(sum({name}) OVER ({window}), 0) AS {name}"
            for name in self._weights
        ]
        return weighted.repartitionById(self._chunk_count, "_chunk").selectExpr(
            f"{self.line_no()} AS line_no",
            f"* EXCEPT ({', '.join(['_row', *self._weights])})",
            *total_exprs,
        )

    def with_total_in_place(self, weight: str) -> DataFrame:
        """Return the rows with ``line_no`` and one weight's sum over all preceding rows, without a shuffle.

        A window would shuffle the rows first, because Spark cannot know that each chunk is a partition.
        """

        def add_running_total(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for batch in batches:
                totals = (
                    np.cumulative_sum(batch["_weight"], include_initial=True) + offset
                )
                offset = totals[-1]
                yield batch.append_column("_in_chunk", pa.array(totals[:-1]))

        weighted = self.rows.selectExpr(
            "*", f"bigint({self._weights[weight]}) AS _weight"
        )
        return weighted.mapInArrow(
            add_running_total, f"{weighted.schema.toDDL()}, _in_chunk BIGINT"
        ).selectExpr(
            f"{self.line_no()} AS line_no",
            "* EXCEPT (_chunk, _row, _weight, _in_chunk)",
            f"{self.chunk_start(weight)} + _in_chunk AS {weight}",
        )


def with_preceding_aggregate(
    sorted_df: DataFrame, name: str, agg_func: str, value_expr: str, by: Sequence[str]
) -> DataFrame:
    """Add the ``"sum"`` or ``"max"`` of ``value_expr`` over the preceding rows in each row's group.

    The rows must be sorted by the non-null group columns ``by`` first, and their order is preserved.
    At most one group spans each chunk boundary, so the state propagated between chunks has at most
    one row per partition.
    """
    return _with_preceding_aggregates(sorted_df, agg_func, {name: value_expr}, by)


def with_preceding_sums(
    sorted_df: DataFrame, by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add several sums like :func:`with_preceding_aggregate`. Keywords map column names to expressions to sum."""
    return _with_preceding_aggregates(sorted_df, "sum", exprs, by)


def _with_preceding_aggregates(
    sorted_df: DataFrame, agg_func: str, exprs: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    df = checkpoint_sorted(sorted_df)
    group_cols = ", ".join(by)
    partials = df.groupBy(*by, "_chunk").agg(
        *(F.expr(f"{agg_func}({expr}) AS {name}") for name, expr in exprs.items())
    )
    over_chunks = (
        f"OVER (PARTITION BY {group_cols} ORDER BY _chunk {PRECEDING_ROWS_FRAME})"
    )
    over_rows = (
        f"OVER (PARTITION BY _chunk, {group_cols} ORDER BY _row {PRECEDING_ROWS_FRAME})"
    )
    prefix_aggs = partials.selectExpr(
        *by,
        "_chunk",
        *(f"{agg_func}({name}) {over_chunks} AS _far_{name}" for name in exprs),
    )
    prefix_aggs = prefix_aggs.dropna("all", subset=[f"_far_{name}" for name in exprs])
    temp_cols = ", ".join(f"_far_{name}, _near_{name}" for name in exprs)
    return (
        df.join(broadcast_if_small(prefix_aggs), [*by, "_chunk"], "left")
        .repartitionById(max(1, df.rdd.getNumPartitions()), "_chunk")
        .selectExpr(
            "*",
            *(
                f"{agg_func}({expr}) {over_rows} AS _near_{name}"
                for name, expr in exprs.items()
            ),
        )
        .selectExpr(
            f"* EXCEPT (_chunk, _row, {temp_cols})",
            *(
                f"{_COMBINE_TEMPLATES[agg_func].format(f'_far_{name}', f'_near_{name}')} AS {name}"
                for name in exprs
            ),
        )
    )
