"""Track which lines of each upload have been received.

Arrivals are stored as bitmap *words*: one bit per line, 60 lines per row. Words merge by bitwise OR, so
duplicates, order and batching have no effect, and an unbounded upload is many small rows, not one large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.operators.positions import PRECEDING_ROWS_FRAME, with_preceding_aggregate
from linemill.operators.sorting import sort_rows

_LINES_PER_WORD = 60

LINE_WORD_INDEX = f"((line_no - 1) DIV {_LINES_PER_WORD})"
LINE_BIT_MASK = f"shiftleft(1L, int((line_no - 1) % {_LINES_PER_WORD}))"

# Words are aggregated in blocks of 2**14, then rolled up twice with a fan-in of 2**22. That covers
# all line numbers, so no aggregation group holds more than 2**22 rows of one upload.
_BLOCK_BITS = 14
_ROLLUP_BLOCK_EXPRS = ("shiftright(_at, 22)", "0L")

_LINE_BOUND_AGGREGATES = ("min(end_line) AS end_line", "max(top_line) AS top_line")

# These schemas exclude the key columns upload_id and block.
BITMAP_WORD_SCHEMA = "word BIGINT, bits BIGINT, end_line BIGINT, top_line BIGINT"
SUMMARY_SCHEMA = "line_count BIGINT, first_line BIGINT, first_gap BIGINT, lines_to_end BIGINT, end_line BIGINT, top_line BIGINT"

STATUS_SCHEMA = "upload_id BIGINT, line_count BIGINT, end_line BIGINT, missing_count BIGINT, first_missing BIGINT, status STRING"


def build_arrival_bitmap(lines: DataFrame) -> DataFrame:
    """Build bitmap words from lines with ``upload_id``, a 1-based ``line_no`` and ``is_last``."""
    return merge_bitmap_words(
        lines.selectExpr(
            "upload_id",
            f"shiftright({LINE_WORD_INDEX}, {_BLOCK_BITS}) AS block",
            f"{LINE_WORD_INDEX} AS word",
            f"{LINE_BIT_MASK} AS bits",
            "IF(is_last, line_no, NULL) AS end_line",
            "line_no AS top_line",
        )
    )


def merge_bitmap_words(words: DataFrame) -> DataFrame:
    """Merge bitmap words into one row per upload and word index."""
    return words.groupBy("upload_id", "block", "word").agg(
        *map(expr, ["bit_or(bits) AS bits", *_LINE_BOUND_AGGREGATES])
    )


def block_summaries(words: DataFrame) -> DataFrame:
    """Return one summary per block for computing upload status. Requires all merged words of each block."""
    return _merge_spans(
        _build_word_spans(words).withColumnRenamed("block", "_block")
    ).withColumnRenamed("_at", "block")


def compute_upload_status(summaries: DataFrame) -> DataFrame:
    """Compute each upload's missing lines and status. Requires all block summaries of each upload.

    An upload ends at the lowest line marked as last. It is ``open`` without such a line,
    ``finished`` once all lines up to it have been received, and otherwise ``incomplete``.
    """
    spans = summaries.withColumnRenamed("block", "_at")
    for block_expr in _ROLLUP_BLOCK_EXPRS:
        spans = _merge_spans(spans.selectExpr("*", f"{block_expr} AS _block"))
    status_expr = "CASE WHEN end_line IS NULL THEN 'open' WHEN missing_count = 0 THEN 'finished' ELSE 'incomplete' END"
    return spans.selectExpr(
        "upload_id",
        "line_count",
        "end_line",
        "coalesce(end_line - lines_to_end, top_line - line_count) AS missing_count",
        "CASE WHEN missing_count = 0 THEN NULL WHEN first_line > 1 THEN 1 ELSE first_gap END AS first_missing",
        f"{status_expr} AS status",
    )


def _lowest_set_bit_sql(bits: str) -> str:
    """Return SQL for the 1-based position of the lowest set bit."""
    return f"bit_count({bits} ^ ({bits} - 1))"


def _build_word_spans(words: DataFrame) -> DataFrame:
    """Summarise each word by its first line, first internal gap, and line count up to the end marker."""
    word_offset = f"word * {_LINES_PER_WORD}"
    gap_mask = "(~(bits | (bits - 1)))"
    gap_position = _lowest_set_bit_sql(gap_mask)
    return words.selectExpr(
        "*",
        "word AS _at",
        "bit_count(bits) AS line_count",
        f"{word_offset} + {_lowest_set_bit_sql('bits')} AS first_line",
        f"IF({gap_position} < top_line - {word_offset}, {word_offset} + {gap_position}, NULL) AS first_gap",
        f"bit_count(bits & (shiftleft(1L, int(end_line - {word_offset})) - 1)) AS lines_to_end",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge span summaries, ordered by ``_at``, into one row per upload and ``_block``."""
    block_window = "PARTITION BY upload_id, _block ORDER BY _at"
    windowed = spans.selectExpr(
        "*",
        f"lag(top_line) OVER ({block_window}) + 1 AS expected",
        f"coalesce(sum(line_count) OVER ({block_window} {PRECEDING_ROWS_FRAME}), 0) AS lines_above",
    )
    block_aggs = [
        "sum(line_count) AS line_count",
        "min(first_line) AS first_line",
        "min(IF(first_line > expected, expected, first_gap)) AS first_gap",
        "min(lines_above + lines_to_end) AS lines_to_end",
        *_LINE_BOUND_AGGREGATES,
    ]
    return windowed.groupBy("upload_id", expr("_block AS _at")).agg(
        *map(expr, block_aggs)
    )


def find_missing_line_ranges(lines: DataFrame) -> DataFrame:
    """Return each range of missing lines, ``first_line`` to ``last_line``, before an upload's end marker.

    An upload without an end marker is checked up to its highest line. Each gap is one row, however long.
    """
    received = lines.groupBy("upload_id", "line_no").agg(
        expr("max(is_last) AS is_last")
    )
    # An end marker sorts above all unmarked lines, so one running max tracks both the end and the previous line.
    progress_expr = "named_struct('ended', is_last <=> true, 'line_no', line_no)"
    return (
        with_preceding_aggregate(
            sort_rows(received, ["upload_id", "line_no"]),
            "above",
            "max",
            progress_expr,
            ["upload_id"],
        )
        .filter("above.ended IS NOT TRUE")
        .selectExpr(
            "upload_id",
            "coalesce(above.line_no, 0) + 1 AS first_line",
            "line_no - 1 AS last_line",
        )
        .filter("first_line <= last_line")
    )
