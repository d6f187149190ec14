"""Batch key, range and prefix lookups against the sorted order of records.

The bounds of all lookups are sorted together with the distinct records, and a running total gives
the number of records before each bound. Lookups are never joined to their matches, so the cost is
one sort, however wide, overlapping or duplicated the lookups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.functions.ordering import MAX_KEY_SENTINEL, key_to_text, text_key
from linemill.operators.joins import broadcast_if_small
from linemill.operators.positions import SortedRows
from linemill.operators.selection import count_record_occurrences
from linemill.operators.sorting import sort_rows

# Tie-breakers that sort a lookup bound before or after records with the same key.
_BEFORE, _RECORD, _AFTER = -1, 0, 1


def _interleave_lookup_bounds(
    record_counts: DataFrame,
    lookups: DataFrame,
    bounds: list[tuple[str, str, int]],
    **weights: str,
) -> SortedRows:
    """Sort each lookup's ``(key, number, side)`` bounds together with ``record_counts`` (number, text, copies)."""
    structs = ", ".join(
        f"named_struct('key', {key}, 'number', {number}, 'side', {side})"
        for key, number, side in bounds
    )
    probes = lookups.selectExpr(
        f"inline(array({structs}))", "lookup_id", "0L AS copies"
    )
    keyed_records = record_counts.selectExpr(
        f"{text_key()} AS key", "number", f"{_RECORD} AS side", "copies"
    )
    combined = probes.unionByName(keyed_records, allowMissingColumns=True)
    return SortedRows(
        sort_rows(combined, ["key", "number", "side"]), before="copies", **weights
    )


def _get_totals_at_bounds(sorted_rows: SortedRows, *total_cols: str) -> DataFrame:
    """Return one row per lookup, with each running total at its lower and upper bound."""
    agg_exprs = [
        f"max(IF(side = {side}, {total_col}, NULL)) AS {total_col}_{suffix}"
        for total_col in total_cols
        for side, suffix in ((_BEFORE, "lower"), (_AFTER, "upper"))
    ]
    return (
        sorted_rows.with_totals_before()
        .filter(f"side != {_RECORD}")
        .groupBy("lookup_id")
        .agg(*map(expr, agg_exprs))
    )


def lookup_records(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up each key (``lookup_id``, ``number``, ``text``).

    Returns the key's position or insertion point as ``line_no``, its ``match_count``, and the record
    at that position as ``found_number`` and ``found_text``, which are null past the last record.
    """
    sorted_rows = _interleave_lookup_bounds(
        count_record_occurrences(records), lookups, [(text_key(), "number", _BEFORE)]
    )
    record_expr = f"IF(side = {_RECORD}, struct(key, number, copies), NULL)"
    reverse_window = (
        "PARTITION BY _chunk ORDER BY line_no DESC ROWS UNBOUNDED PRECEDING"
    )
    probes = (
        sorted_rows.with_totals_before()
        .selectExpr(
            "*", f"last({record_expr}, true) OVER ({reverse_window}) AS in_chunk"
        )
        .filter(f"side = {_BEFORE}")
    )
    # A key after its chunk's last record falls back to the first record of a later chunk (one row per chunk).
    chunk_first_records = (
        sorted_rows.rows.filter(f"side = {_RECORD}")
        .groupBy("_chunk")
        .agg(expr(f"min({record_expr}) AS chunk_head"))
        .selectExpr(f"{sorted_rows.chunk_start('before')} AS before", "chunk_head")
    )
    return (
        probes.join(broadcast_if_small(chunk_first_records), "before", "left")
        .selectExpr("*", "coalesce(in_chunk, chunk_head) AS found")
        .selectExpr(
            "lookup_id",
            "before + 1 AS line_no",
            "IF(found.key = key AND found.number = number, found.copies, 0) AS match_count",
            "found.number AS found_number",
            f"{key_to_text('found.key')} AS found_text",
        )
    )


def count_records_before_bounds(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count the records below each range (``before_lower``) and at or below its upper bound (``before_upper``)."""
    bounds = [
        (text_key(), "number", _BEFORE),
        (text_key("end_text"), "end_number", _AFTER),
    ]
    return _get_totals_at_bounds(
        _interleave_lookup_bounds(count_record_occurrences(records), lookups, bounds),
        "before",
    )


def lookup_ranges(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up each range from (``text``, ``number``) to (``end_text``, ``end_number``), inclusive.

    Returns ``record_count``, ``first_line`` and ``last_line``; an empty or reversed range has 0 and two nulls.
    """
    return count_records_before_bounds(records, lookups).selectExpr(
        "lookup_id",
        "greatest(before_upper - before_lower, 0) AS record_count",
        "IF(before_upper > before_lower, before_lower + 1, NULL) AS first_line",
        "IF(before_upper > before_lower, before_upper, NULL) AS last_line",
    )


def lookup_prefixes(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up the records whose text starts with each lookup's ``text``.

    Returns ``record_count``, the distinct ``text_count`` and ``first_line``, which is null if nothing matches.
    """
    text_counts = count_record_occurrences(records.selectExpr("0L AS number", "text"))
    bounds = [
        (text_key(), "0L", _BEFORE),
        (f"concat({text_key()}, {MAX_KEY_SENTINEL})", "0L", _AFTER),
    ]
    sorted_rows = _interleave_lookup_bounds(
        text_counts, lookups, bounds, texts=f"int(side = {_RECORD})"
    )
    return _get_totals_at_bounds(sorted_rows, "before", "texts").selectExpr(
        "lookup_id",
        "before_upper - before_lower AS record_count",
        "texts_upper - texts_lower AS text_count",
        "IF(before_upper > before_lower, before_lower + 1, NULL) AS first_line",
    )
