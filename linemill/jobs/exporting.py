"""Export tables, optionally combined with text sources, as a single sorted text dataset."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from linemill.arguments import PathLike
from linemill.functions.lines import canonical_line
from linemill.functions.literals import quoted
from linemill.jobs.cleaning import RowCounts
from linemill.jobs.sort import write_sorted
from linemill.operators.records import IS_SINGLE_LINE_RECORD, parse_records
from linemill.sources.filesystem import validate_output_path

REPORT = "_report.json"

_log = logging.getLogger(__name__)


def export_table_sorted(
    table: DataFrame, number_col: str, text_col: str, output_path: PathLike
) -> RowCounts:
    """Write two columns as sorted lines without trimming the text. Rows with a null, CR or LF are dropped and counted."""
    records = table.selectExpr(
        f"bigint({quoted(number_col)}) AS number", f"{quoted(text_col)} AS text"
    )
    return _write_and_report(
        {"table": records.selectExpr("*", f"{IS_SINGLE_LINE_RECORD} AS ok")},
        output_path,
    )["table"]


def merge_mixed_sources(
    sources: Mapping[str, DataFrame], output_path: PathLike
) -> dict[str, RowCounts]:
    """Merge named sources into one sorted output and return the kept and dropped row counts per source.

    Each source has either raw lines in ``value``, or ``number`` and ``text`` columns. Typed rows are
    formatted as lines and then parsed, so their text is trimmed in the same way as raw lines.
    """
    if not sources:
        raise ValueError("there must be at least one source")
    line_expr = f"IF({IS_SINGLE_LINE_RECORD}, {canonical_line()}, NULL) AS value"
    parsed = {
        name: parse_records(
            df.selectExpr("value" if "value" in df.columns else line_expr)
        )
        for name, df in sources.items()
    }
    return _write_and_report(parsed, output_path)


def _write_and_report(
    sources: Mapping[str, DataFrame], output_path: PathLike
) -> dict[str, RowCounts]:
    """Sort and write the valid (``ok``) rows, along with a row count report. Invalid rows are only counted."""
    tagged_dfs = (
        df.selectExpr("ok", "number", "text", f"{idx} AS source")
        for idx, df in enumerate(sources.values())
    )
    rows = reduce(DataFrame.unionByName, tagged_dfs)
    output = validate_output_path(rows.sparkSession, output_path)
    counts = Counter(
        {
            (source, ok): count
            for source, ok, count in rows.groupBy("source", "ok").count().collect()
        }
    )
    write_sorted(rows.filter("ok"), output)
    counts_by_source = {
        name: RowCounts(counts[idx, True], counts[idx, False])
        for idx, name in enumerate(sources)
    }
    (output / REPORT).write_json(
        {name: row_counts._asdict() for name, row_counts in counts_by_source.items()}
    )
    _log.info("wrote %s: %s", output, counts_by_source)
    return counts_by_source
