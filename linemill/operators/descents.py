"""Validate the sort order of arbitrarily large files.

A *descent* is a record that sorts before the previous record. A *span* summarises consecutive
lines by their counts and their first and last record. Adjacent spans can be merged, adding a
descent if one occurs at their boundary, so each file is summarised by tree aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.functions.lines import canonical_line
from linemill.functions.ordering import text_key
from linemill.operators.positions import PRECEDING_ROWS_FRAME
from linemill.operators.records import parse_records

# Spans are merged in blocks of 2**14 line numbers, and then twice more with a fan-in of 2**25.
# That covers all 64 bits, so no merge handles more than 2**25 rows of one file, regardless of its line numbering.
_BLOCK_ID_EXPRS = ("shiftright(_at, 14)", "shiftright(_at, 25)", "0L")

# Pickle this module's task function by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_sorted(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report whether each file's valid lines are in record order, and its first out-of-order line."""
    return compute_order_stats(lines, by).selectExpr(
        *by,
        "line_count",
        "line_count - record_count AS malformed_count",
        "descent_count",
        "first_descent",
        "descent_count = 0 AS is_sorted",
    )


def compute_order_stats(
    lines: DataFrame, by: Sequence[str], as_read: bool = False
) -> DataFrame:
    """Compute statistics for each file, identified by the ``by`` columns and ordered by its unique ``line_no``.

    Returns ``line_count``, ``record_count``, ``descent_count``, ``first_descent`` (a line number),
    and a ``checksum`` that ignores order and formatting: the sum of the CRC-32 of every record's
    canonical line. Set ``as_read`` if most rows are already consecutive, as when read directly
    from files. They are then pre-aggregated within each partition, and only the summaries are shuffled.
    """
    keyed = parse_records(lines.selectExpr(*by, "line_no AS _at", "value")).selectExpr(
        *by,
        "_at",
        f"binary({text_key()}) AS key",
        "number",
        f"coalesce(crc32(binary({canonical_line()})), 0) AS crc",
    )
    spans = _merge_spans(
        (
            _build_spans_without_shuffle(keyed, by)
            if as_read
            else _build_line_spans(keyed, by)
        ),
        by,
    )
    for block_expr in _BLOCK_ID_EXPRS[1:]:
        spans = _merge_spans(
            spans.withColumnRenamed("_block", "_at").selectExpr(
                "*", f"{block_expr} AS _block"
            ),
            by,
        )
    return spans.drop("_block", "_head_line", "_head", "_tail")


def _build_line_spans(keyed: DataFrame, by: Sequence[str]) -> DataFrame:
    record_expr = "IF(key IS NULL, NULL, struct(key, number))"
    blocks = keyed.selectExpr("*", f"{_BLOCK_ID_EXPRS[0]} AS _block").repartition(
        *by, "_block"
    )
    return blocks.selectExpr(
        *by,
        "_block",
        "_at",
        "1L AS line_count",
        "bigint(key IS NOT NULL) AS record_count",
        "0L AS descent_count",
        "bigint(NULL) AS first_descent",
        "crc AS checksum",
        "IF(key IS NULL, NULL, _at) AS _head_line",
        f"{record_expr} AS _head",
        f"{record_expr} AS _tail",
    )


# Span columns computed in Arrow, each mapped to (source column, aggregate function, SQL type).
_ARROW_SPAN_AGGREGATES = {
    "_at": ("_at", "min", "BIGINT"),
    "line_count": ("_at", "count", "BIGINT"),
    "record_count": ("key", "count", "BIGINT"),
    "descent_count": ("descent_line", "count", "BIGINT"),
    "first_descent": ("descent_line", "min", "BIGINT"),
    "checksum": ("crc", "sum", "BIGINT"),
    "_head_line": ("record_line", "min", "BIGINT"),
    "head_key": ("key", "first", "BINARY"),
    "head_number": ("number", "first", "BIGINT"),
    "tail_key": ("key", "last", "BINARY"),
    "tail_number": ("number", "last", "BIGINT"),
}


def _build_spans_without_shuffle(keyed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build spans from Arrow batches, because Spark cannot access the previous row without a shuffle."""
    fields = [
        keyed.select(*by).schema.toDDL(),
        *(
            f"{name} {sql_type}"
            for name, (*_, sql_type) in _ARROW_SPAN_AGGREGATES.items()
        ),
    ]
    endpoint_exprs = [
        f"IF({end}_key IS NULL, NULL, named_struct('key', {end}_key, 'number', {end}_number)) AS _{end}"
        for end in ("head", "tail")
    ]
    spans = keyed.mapInArrow(partial(_summarise_batches, list(by)), ", ".join(fields))
    return spans.selectExpr("*", f"{_BLOCK_ID_EXPRS[0]} AS _block", *endpoint_exprs)


def _summarise_batches(
    by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def lag(column: pa.Array) -> pa.Array:
        """Return the last non-null value before each row."""
        return pa.concat_arrays(
            [pa.nulls(1, column.type), pc.fill_null_forward(column)[:-1]]
        )

    for batch in batches:
        line_no = batch["_at"]
        key = batch["key"]
        number = batch["number"]
        same_file = (pc.equal(batch[name], lag(batch[name])) for name in by)
        is_consecutive = reduce(
            pc.and_, same_file, pc.equal(pc.subtract(line_no, lag(line_no)), 1)
        )
        span_id = pc.cumulative_sum(pc.if_else(is_consecutive.fill_null(False), 0, 1))
        is_lower = pc.if_else(
            pc.equal(key, lag(key)),
            pc.less(number, lag(number)),
            pc.less(key, lag(key)),
        )
        is_descent = pc.and_(
            is_lower, pc.equal(span_id, lag(pc.if_else(key.is_valid(), span_id, None)))
        )
        annotated = (
            pa.table(batch)
            .append_column("span", span_id)
            .append_column("descent_line", pc.if_else(is_descent, line_no, None))
            .append_column("record_line", pc.if_else(key.is_valid(), line_no, None))
        )
        aggregates = [
            (source, aggregate)
            for source, aggregate, _ in _ARROW_SPAN_AGGREGATES.values()
        ]
        spans = annotated.group_by([*by, "span"], use_threads=False).aggregate(
            aggregates
        )
        yield from spans.select([*by, *map("_".join, aggregates)]).rename_columns(
            [*by, *_ARROW_SPAN_AGGREGATES]
        ).to_batches()


def _merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the spans of each ``_block``, ordered by ``_at``, into a single span."""
    prev_tail = f"last(_tail, true) OVER (PARTITION BY {', '.join([*by, '_block'])} ORDER BY _at {PRECEDING_ROWS_FRAME})"
    agg_exprs = [
        "sum(line_count) AS line_count",
        "sum(record_count) AS record_count",
        "sum(descent_count) + count(_seam_descent) AS descent_count",
        "min(least(first_descent, _seam_descent)) AS first_descent",
        "CAST(sum(checksum) AS DECIMAL(38, 0)) AS checksum",
        "min(_head_line) AS _head_line",
        "min_by(_head, _head_line) AS _head",
        "max_by(_tail, _head_line) AS _tail",
    ]
    with_boundary_descents = spans.selectExpr(
        "*", f"IF(_head < {prev_tail}, _head_line, NULL) AS _seam_descent"
    )
    return with_boundary_descents.groupBy(*by, "_block").agg(*map(expr, agg_exprs))
