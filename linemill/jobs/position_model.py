"""A learned index: a small model that predicts a key's position in the sorted records.

The model is a piecewise-linear function. Its knots are quantiles of all records, with long texts
truncated, and a single counting pass gives each knot's exact position. The line range between two
knots is therefore guaranteed to contain every key between them. See Kraska et al., "The Case for
Learned Index Structures" (SIGMOD 2018).
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, get

from linemill.arguments import PathLike, require_positive
from linemill.functions.literals import sql_array
from linemill.functions.ordering import (
    key_bytes,
    record_key,
    record_key_array,
    record_order,
)
from linemill.operators.bisection import bucketize_records
from linemill.operators.selection import select_quantile_records
from linemill.sources.parquet import read_table, write_table
from linemill.sources.workspace import checkpoint

# One row per knot, plus a sentinel row with a null key that marks the end of the records.
_MODEL_SCHEMA = "number BIGINT, text STRING, first_line BIGINT, copies BIGINT"
_PREFIX_LENGTHS = [32 << shift for shift in range(16)]

# Number of bytes after the common prefix used to interpolate between knots with different texts.
_INTERPOLATION_BYTES = 6
_SEGMENT_TYPE = "STRUCT<low: BIGINT, high: BIGINT, shared: INT, start: DOUBLE, stop: DOUBLE, knot_line: BIGINT>"


def _assign_segments(keys: DataFrame, knots: list[tuple[int, str]]) -> DataFrame:
    """Add ``_segment`` (the number of knots at or below each key) and ``_on_knot`` (whether the key equals a knot)."""
    bucketed = bucketize_records(
        keys.selectExpr("*", f"{record_key()} AS _key"), "_key", knots, "_segment"
    )
    lower_knot = get(record_key_array(knots), col("_segment") - 1)
    return bucketed.withColumn("_on_knot", lower_knot.eqNullSafe(col("_key")))


def _truncate_knots(quantiles: DataFrame, max_bytes: int) -> list[tuple[int, str]]:
    """Return the quantiles with each text truncated to a prefix that distinguishes it from adjacent texts.

    If the texts still exceed ``max_bytes``, repeatedly drop every other knot until they fit.
    """
    neighbor_exprs = [
        f"{func}(text) OVER (ORDER BY step) AS {func}" for func in ("lag", "lead")
    ]
    is_distinct_prefix = "left(text, n) IS DISTINCT FROM left(lag, n) AND left(text, n) IS DISTINCT FROM left(lead, n)"
    prefix_length = f"get(filter({sql_array(_PREFIX_LENGTHS, 'INT')}, n -> {is_distinct_prefix}), 0)"
    truncated_text = f"coalesce(left(text, {prefix_length}), text) AS text"
    knots = checkpoint(
        quantiles.selectExpr("*", *neighbor_exprs).selectExpr(
            "step", "number", truncated_text
        )
    )
    sizes = [
        size
        for _, size in sorted(knots.selectExpr("step", "octet_length(text)").collect())
    ]
    stride = 1
    while sum(sizes[stride - 1 :: stride]) > max_bytes:
        stride *= 2
    return sorted(
        set(
            map(
                tuple, knots.filter(f"(step + 1) % {stride} = 0").drop("step").collect()
            )
        ),
        key=record_order,
    )


def learn_positions(
    records: DataFrame,
    model_path: PathLike,
    knot_count: int = 249,
    max_bytes: int = 1 << 20,
) -> None:
    """Fit and save a model with at most ``knot_count`` knots and ``max_bytes`` of knot text.

    Each knot stores four values, so the default model has at most 1000 values regardless of the record count.
    """
    require_positive(knot_count=knot_count, max_bytes=max_bytes)
    records = records.select("number", "text")
    total = records.count()
    knots = _truncate_knots(
        select_quantile_records(records, max(1, min(knot_count, total) - 1), total),
        max_bytes,
    )[:knot_count]

    count_rows = (
        _assign_segments(records, knots)
        .groupBy("_segment", "_on_knot")
        .count()
        .collect()
    )
    counts = {(segment, on_knot): count for segment, on_knot, count in count_rows}
    model, line_no = [], 1
    for segment, (number, text) in enumerate([*knots, (None, None)]):
        line_no += counts.get((segment, False), 0)
        match_count = counts.get((segment + 1, True), 0)
        model.append(
            {
                "number": number,
                "text": text,
                "first_line": line_no,
                "copies": match_count,
            }
        )
        line_no += match_count
    knot_table = records.sparkSession.createDataFrame(
        pa.Table.from_pylist(model), _MODEL_SCHEMA
    )
    write_table(knot_table.coalesce(1), model_path)


def predict_positions(keys: DataFrame, model_path: PathLike) -> DataFrame:
    """Replace ``number`` and ``text`` with ``predicted_line`` and its bounds, ``low_line`` and ``high_line``."""
    model = read_table(keys.sparkSession, model_path, _MODEL_SCHEMA).collect()
    model.sort(key=lambda row: row["first_line"])
    knots = [(row["number"], row["text"]) for row in model[:-1]]
    segments = [
        _fit_segment(lower_knot, upper_knot)
        for lower_knot, upper_knot in zip([None, *model], model)
    ]
    key_slice = f"rpad(substr(binary(_key.key), _line.shared + 1, {_INTERPOLATION_BYTES}), {_INTERPOLATION_BYTES}, X'00')"
    numeric_key = f"IF(_line.shared IS NULL, double(number), double(conv(hex({key_slice}), 16, 10)))"
    fraction = f"least(1, greatest(0, coalesce(try_divide({numeric_key} - _line.start, _line.stop - _line.start), 0.5)))"
    prediction_exprs = {
        "predicted_line": f"_line.low + bigint(round({fraction} * (_line.high - _line.low)))",
        "low_line": "_line.low",
        "high_line": "_line.high",
    }
    return (
        _assign_segments(keys, knots)
        .selectExpr("*", f"{sql_array(segments, _SEGMENT_TYPE)}[_segment] AS _line")
        .selectExpr(
            "* EXCEPT (number, text, _key, _segment, _on_knot, _line)",
            *(
                f"IF(_on_knot, _line.knot_line, {expr}) AS {name}"
                for name, expr in prediction_exprs.items()
            ),
        )
    )


def _fit_segment(lower_knot: Row | None, upper_knot: Row) -> dict[str, float]:
    """Fit a linear segment between two knots, using their numbers if the texts match and the differing bytes otherwise."""
    if lower_knot is None:
        return {"low": 1, "high": upper_knot["first_line"]}
    knot_line = lower_knot["first_line"]
    segment = {
        "knot_line": knot_line,
        "low": knot_line + lower_knot["copies"],
        "high": upper_knot["first_line"],
    }
    if upper_knot["text"] is None:
        return segment
    if lower_knot["text"] == upper_knot["text"]:
        return {
            **segment,
            "start": float(lower_knot["number"]),
            "stop": float(upper_knot["number"]),
        }
    knot_keys = [key_bytes(lower_knot["text"]), key_bytes(upper_knot["text"])]
    prefix_length = len(os.path.commonprefix(knot_keys))
    start, stop = (
        int.from_bytes(
            key[prefix_length : prefix_length + _INTERPOLATION_BYTES].ljust(
                _INTERPOLATION_BYTES, b"\0"
            )
        )
        for key in knot_keys
    )
    return {
        **segment,
        "shared": prefix_length,
        "start": float(start),
        "stop": float(stop),
    }
