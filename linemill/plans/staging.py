"""Stage input tables as the files and streams that the jobs read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linemill.functions.lines import BYTE_ORDER_MARK
from linemill.functions.literals import sql_string
from linemill.operators.plan_facts import estimate_num_partitions
from linemill.operators.sorting import sort_rows
from linemill.session import temporary_settings
from linemill.sources.blobs import write_blobs
from linemill.sources.filesystem import CURRENT_RUN_PART_PREFIX, Location
from linemill.sources.parquet import write_table
from linemill.sources.text import write_lines
from linemill.sources.workspace import scratch_folder
from linemill.streaming.inbox import watch_table, watch_text

BLOB_NAME = "concat(blob_id, '.txt')"
BLOB_ID = "bigint(substring_index(file, '.', 1)) AS blob_id"

NUM_REPLAY_BATCHES = 3

# Files start with a byte-order mark (BOM) so that a leading U+FEFF in the data is not mistaken for one.
_BOM_LITERAL = sql_string(BYTE_ORDER_MARK)

# Text files cannot represent nulls, so write them as empty lines, which are also malformed records.
_LINE_VALUE_EXPR = "coalesce(value, '')"


@contextmanager
def as_text_dataset(lines: DataFrame) -> Iterator[Location]:
    """Yield a temporary text dataset containing the lines in their current order."""
    with scratch_folder(lines.sparkSession, "input") as folder:
        write_text_dataset(lines, folder)
        yield folder


def write_text_dataset(lines: DataFrame, path: str | Location) -> None:
    """Write the lines in their current order as a text dataset that round-trips on read."""
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    write_lines(
        lines.selectExpr(
            f"concat(IF({is_first_row}, {_BOM_LITERAL}, ''), {_LINE_VALUE_EXPR}) AS value"
        ),
        path,
    )


@contextmanager
def as_files(blobs: DataFrame) -> Iterator[Location]:
    """Yield a temporary folder containing one ``<blob_id>.txt`` file per blob."""
    with scratch_folder(blobs.sparkSession, "files") as folder:
        write_blobs(blobs.selectExpr(f"{BLOB_NAME} AS name", "content"), folder)
        yield folder


@contextmanager
def as_named_files(
    lines: DataFrame, joint: str = f"/{CURRENT_RUN_PART_PREFIX}-"
) -> Iterator[Location]:
    """Yield a temporary folder containing one text dataset per ``name``, ordered by ``line_no``.

    Lines are distributed evenly across tasks, so a large file is split into part files. Each part is named
    ``<name><joint><partition id>.txt``. A row with a null line number represents an empty file.
    """
    parts_df = sort_rows(
        lines.select("name", "line_no", "value"), ["name", "line_no"]
    ).selectExpr(
        f"concat(name, '{joint}', lpad(spark_partition_id(), 5, '0'), '.txt') AS name",
        f"binary(IF(line_no IS NULL, '', concat({_LINE_VALUE_EXPR}, char(10)))) AS content",
    )
    with scratch_folder(lines.sparkSession, "files") as folder:
        write_blobs(parts_df, folder, hidden_too=True, head=BYTE_ORDER_MARK.encode())
        yield folder


def _assign_replay_batches(df: DataFrame, arrival_expr: str) -> DataFrame:
    """Add a zero-based ``delivery`` batch ID by bucketing the integer expression ``arrival_expr`` into quantiles."""
    percentiles = ", ".join(
        f"{i / NUM_REPLAY_BATCHES}D" for i in range(1, NUM_REPLAY_BATCHES)
    )
    (bounds,) = df.selectExpr(
        f"approx_percentile(double({arrival_expr}), array({percentiles}), 100)"
    ).first()
    indicator_exprs = (
        f"IF(double({arrival_expr}) > {bound!r}D, 1, 0)" for bound in bounds or ()
    )
    return df.selectExpr("*", f"{' + '.join(['0', *indicator_exprs])} AS delivery")


def _replay_batches(
    scratch: Location,
    num_partitions: int,
    start_query: Callable[[Location], StreamingQuery],
) -> None:
    """Move batches into the inbox one at a time, restarting the streaming query for each.

    A query's shuffle partition count is fixed at its first start, so it must be sized for the data.
    """
    inbox = scratch / "inbox"
    inbox.make_folder()
    with temporary_settings(
        scratch.spark, {"spark.sql.shuffle.partitions": num_partitions}
    ):
        for batch_id in range(NUM_REPLAY_BATCHES):
            batch_folder = scratch / f"pending/delivery={batch_id}"
            if batch_folder.exists():
                batch_folder.rename_to(inbox / f"delivery-{batch_id}")
                start_query(inbox).awaitTermination()


def replay_rows(
    df: DataFrame, arrival_expr: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay all rows through a streaming query in ``arrival_expr`` order, restarting it between batches."""
    spark = df.sparkSession
    with scratch_folder(spark, "feed") as scratch:
        write_table(
            _assign_replay_batches(df, arrival_expr),
            scratch / "pending",
            by=["delivery"],
        )
        _replay_batches(
            scratch,
            estimate_num_partitions(df),
            lambda inbox: start_query(watch_table(spark, inbox, df.schema.toDDL())),
        )


def replay_files(
    blobs: DataFrame,
    arrival_expr: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Like :func:`replay_rows`, but write the blobs as text files and stream their lines to the query."""
    spark = blobs.sparkSession
    name_expr = f"concat('delivery=', delivery, '/', {BLOB_NAME}) AS name"
    with scratch_folder(spark, "feed") as scratch:
        write_blobs(
            _assign_replay_batches(blobs, arrival_expr).selectExpr(
                name_expr, "content"
            ),
            scratch / "pending",
        )
        _replay_batches(
            scratch,
            estimate_num_partitions(blobs),
            lambda inbox: start_query(watch_text(spark, inbox)),
        )
