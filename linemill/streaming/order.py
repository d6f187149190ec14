"""Detect lines that sort before the preceding line, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from linemill.arguments import PathLike
from linemill.functions.lines import is_valid, extract_number, text_of
from linemill.functions.ordering import record_key
from linemill.sources.append_table import AppendTable
from linemill.sources.block_table import BLOCK_KEY, BlockTable
from linemill.sources.workspace import checkpoint
from linemill.streaming.feed import LINE_KEY, ArrivalTracker
from linemill.streaming.job import StreamingJob

_LINES_PER_BLOCK = 1 << 14
_PAIR_SCHEMA = "line_no BIGINT, value STRING, previous_value STRING"


def _build_sort_key(line_col: str) -> str:
    return record_key(text_of(line_col), extract_number(line_col))


class OrderMonitor(StreamingJob):
    """Records a sort order violation once two adjacent valid lines have both arrived and are out of order.

    Each line belongs to two adjacent pairs. A partial pair is kept in state only until its other line arrives.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self._arrivals = ArrivalTracker(spark, self.root)
        self._halves = BlockTable(spark, self.root / "halves", _PAIR_SCHEMA)
        self._findings = AppendTable(
            spark, self.root / "findings", f"upload_id BIGINT, {_PAIR_SCHEMA}"
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(
            feed_df.select(*LINE_KEY, "value").writeStream.foreachBatch(
                self._take_batch
            ),
            interval,
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each pair is keyed by the line number of its second line.
        stack_expr = "stack(2, line_no, value, NULL, try_add(line_no, 1), NULL, value) AS (line_no, value, previous_value)"
        partial_pairs_df = (
            self._arrivals.first_copies(batch_df, batch_id)
            .selectExpr("upload_id", stack_expr)
            .filter("line_no > 1")
        )
        partial_pairs_df = partial_pairs_df.selectExpr(
            "*", f"line_no DIV {_LINES_PER_BLOCK} AS block"
        )
        agg_exprs = [
            "max(value) AS value",
            "max(previous_value) AS previous_value",
            "count(*) = 2 AS is_whole",
        ]
        state_df = self._halves.read(partial_pairs_df, before=batch_id)
        pairs_df = checkpoint(
            partial_pairs_df.unionByName(state_df)
            .groupBy(*BLOCK_KEY, "line_no")
            .agg(*map(expr, agg_exprs))
        )

        self._halves.write(
            pairs_df.filter("NOT is_whole").drop("is_whole"),
            batch_id,
            lambda _: pairs_df.select(BLOCK_KEY),
        )
        valid_pairs_df = pairs_df.filter(
            f"{is_valid('value')} AND {is_valid('previous_value')}"
        )
        violations_df = valid_pairs_df.filter(
            f"{_build_sort_key('value')} < {_build_sort_key('previous_value')}"
        )
        self._findings.append(violations_df.drop("block", "is_whole"), batch_id)

    def findings(self) -> DataFrame:
        return self._findings.read()
