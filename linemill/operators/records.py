"""Parse lines into records and format records as lines. Columns that an operator does not consume pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linemill.functions.lines import (
    canonical_line,
    has_line_break,
    is_valid,
    extract_number,
    text_of,
)
from linemill.functions.literals import quoted

RECORD_SCHEMA = "number BIGINT, text STRING"

IS_VALID_RECORD = "number IS NOT NULL AND text IS NOT NULL"
IS_SINGLE_LINE_RECORD = f"{IS_VALID_RECORD} AND NOT {has_line_break('text')}"


def get_columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted names of all columns not in ``excluded``."""
    return [quoted(name) for name in df.columns if name not in excluded]


def parse_records(lines: DataFrame, col: str = "value") -> DataFrame:
    """Parse each line into ``ok``, ``number`` and ``text``. A malformed line yields false and two nulls."""
    line_col = quoted(col)
    return lines.selectExpr("*", f"{is_valid(line_col)} AS _ok").selectExpr(
        *get_columns_except(lines, col),
        "_ok AS ok",
        f"IF(_ok, {extract_number(line_col)}, NULL) AS number",
        f"IF(_ok, {text_of(line_col)}, NULL) AS text",
    )


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep the rows that :func:`parse_records` marked as valid."""
    return parsed.filter("ok").drop("ok")


def valid_records(lines: DataFrame, col: str = "value") -> DataFrame:
    """Combine :func:`parse_records` and :func:`drop_malformed`, validating each line only once."""
    line_col = quoted(col)
    return lines.filter(is_valid(line_col)).selectExpr(
        *get_columns_except(lines, col),
        f"{extract_number(line_col)} AS number",
        f"{text_of(line_col)} AS text",
    )


def format_records(records: DataFrame) -> DataFrame:
    """Replace ``number`` and ``text`` with the formatted line ``value``, which is null if either is null."""
    return records.selectExpr(
        *get_columns_except(records, "number", "text"), f"{canonical_line()} AS value"
    )
