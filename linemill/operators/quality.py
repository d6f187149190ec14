"""Data quality reports for checking input files before sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.draws import MAX_NUMBER
from linemill.functions.lines import BYTE_ORDER_MARK, canonical_line
from linemill.functions.literals import sql_string
from linemill.operators.records import parse_records

_NUMBER_BINS = 9


def file_quality_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Report how many lines a sort would keep, drop and rewrite for each ``file_id`` in ``lines`` or ``files``.

    Pre-aggregating by file and text spreads a large file over all tasks.
    """
    text_aggs = [
        "count(*) AS lines",
        f"count_if(raw != {canonical_line()}) AS rewritten",
        "max(coalesce(octet_length(raw), 0)) AS longest",
    ]
    file_aggs = {
        "line_count": "sum(lines)",
        "malformed_count": "sum(IF(text IS NULL, lines, 0))",
        "rewritten_count": "sum(rewritten)",
        "text_count": "count(text)",
        "max_line_bytes": "bigint(max(longest))",
    }
    file_metrics = (
        parse_records(lines.selectExpr("file_id", "value", "value AS raw"))
        .groupBy("file_id", "text")
        .agg(*map(F.expr, text_aggs))
        .groupBy("file_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in file_aggs.items()))
    )
    return (
        files.select("file_id", "path")
        .join(file_metrics, "file_id", "full")
        .selectExpr(
            "file_id",
            "path",
            *(f"coalesce({name}, 0) AS {name}" for name in file_aggs),
            "malformed_count / line_count AS malformed_share",
        )
    )


def encoding_report(blobs: DataFrame) -> DataFrame:
    """Report the byte-order mark, line endings and UTF-8 validity of ``content`` for each ``blob_id``."""
    bom, cr, lf, crlf = (
        sql_string(text) for text in (BYTE_ORDER_MARK, "\r", "\n", "\r\n")
    )

    def matched_bytes_sql(substring: str) -> str:
        return f"(byte_count - octet_length(replace(raw, {substring}, '')))"

    return blobs.selectExpr(
        "blob_id", "string(content) AS raw", "bigint(length(content)) AS byte_count"
    ).selectExpr(
        "blob_id",
        "byte_count",
        f"startswith(raw, {bom}) AS has_bom",
        f"{matched_bytes_sql(crlf)} DIV 2 AS crlf_count",
        f"{matched_bytes_sql(lf)} - crlf_count AS lf_count",
        f"{matched_bytes_sql(cr)} - crlf_count AS cr_count",
        f"NOT (raw IN ('', {bom}) OR endswith(raw, {cr}) OR endswith(raw, {lf})) AS unterminated",
        "crlf_count + lf_count + cr_count + int(unterminated) AS line_count",
        "is_valid_utf8(raw) AS valid_utf8",
    )


def _square_sql(count: str) -> str:
    return f"CAST({count} AS DECIMAL(19, 0)) * {count}"


def _chi_square_sql(num_bins: str | int, total: str, sum_of_squares: str) -> str:
    """Return chi-square SQL for equally likely bins, using exact arithmetic to avoid catastrophic cancellation."""
    return f"try_divide(double({num_bins} * ({sum_of_squares}) - {_square_sql(total)}), {total})"


def uniformity_report(records: DataFrame) -> DataFrame:
    """Report chi-square statistics per ``file_id`` for texts and nine equal bins of the generator's number range."""
    bin_expr = f"IF(number BETWEEN 1 AND {MAX_NUMBER}, (number - 1) DIV {MAX_NUMBER // _NUMBER_BINS}, NULL)"
    bin_cols = [f"cell_{index}" for index in range(_NUMBER_BINS)]
    text_aggs = [
        "count(*) AS records",
        *(f"count_if(cell = {index}) AS {name}" for index, name in enumerate(bin_cols)),
    ]
    file_aggs = [
        "sum(records) AS record_count",
        "count(*) AS text_count",
        f"sum({_square_sql('records')}) AS text_squares",
        f"sum({' + '.join(bin_cols)}) AS inside",
        *(f"sum({name}) AS {name}" for name in bin_cols),
    ]
    return (
        records.selectExpr("file_id", "text", f"{bin_expr} AS cell")
        .groupBy("file_id", "text")
        .agg(*map(F.expr, text_aggs))
        .groupBy("file_id")
        .agg(*map(F.expr, file_aggs))
        .selectExpr(
            "file_id",
            "record_count",
            "text_count",
            "record_count - inside AS outside_count",
            f"{_chi_square_sql('text_count', 'record_count', 'text_squares')} AS text_chi2",
            f"{_chi_square_sql(_NUMBER_BINS, 'inside', ' + '.join(map(_square_sql, bin_cols)))} AS number_chi2",
        )
    )
