"""Generate random records. Each record depends only on the seed, its row id and the vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from linemill.arguments import require_positive
from linemill.functions.draws import (
    DEFAULT_SEED,
    DEFAULT_TEXTS,
    random_below,
    random_number,
    random_text,
)
from linemill.functions.lines import canonical_line
from linemill.functions.shards import DEFAULT_SHARDS, row_id_at, shard_at
from linemill.operators.plan_facts import is_broadcastable
from linemill.operators.positions import SortedRows
from linemill.operators.sorting import sort_rows
from linemill.session import compute_partition_count, get_shuffle_partitions

ROWS_PER_TASK = 5_000_000

_MAX_SCALED_WEIGHT = 1 << 32
_LONGEST_SEQUENCE = 1 << 16


def generate_row_ids(
    spark: SparkSession, span: range, name: str = "row_id"
) -> DataFrame:
    """Generate the integers of ``span`` in order, scaling the partition count to the number of rows."""
    return spark.range(
        span.start,
        span.stop,
        1,
        compute_partition_count(spark, len(span), ROWS_PER_TASK),
    ).toDF(name)


def _validate_texts(texts: Sequence[str] | None) -> Sequence[str]:
    if texts is None:
        return DEFAULT_TEXTS
    if (
        isinstance(texts, str)
        or not texts
        or not all(isinstance(text, str) for text in texts)
    ):
        raise ValueError("texts must be a non-empty list of strings")
    return texts


def _accumulate_weights_distributed(choices: DataFrame) -> tuple[DataFrame, int, int]:
    """Return sorted choices with cumulative weight offsets (``_first_ticket``), their count and their total weight."""
    rows = SortedRows(sort_rows(choices, choices.columns), _first_ticket="tickets")
    return (
        rows.with_totals_before().drop("line_no", "_chunk"),
        rows.count,
        rows.total("_first_ticket"),
    )


def _accumulate_weights_small(choices: DataFrame) -> tuple[DataFrame, int, int]:
    """Accumulate the weights of broadcastable choices on the driver, avoiding the jobs of a distributed sort."""
    table = choices.toArrow().sort_by(
        [(name, "ascending") for name in choices.columns], null_placement="at_start"
    )
    *offsets, total_weight = accumulate(table["tickets"].to_pylist(), initial=0)
    with_offsets = table.append_column("_first_ticket", pa.array(offsets, pa.int64()))
    return choices.sparkSession.createDataFrame(with_offsets), len(table), total_weight


class WeightedSampler:
    """Sample distinct choices, with a ``text`` column, in proportion to their integer weights (``tickets``).

    Each choice covers an interval of the cumulative weight range, and each row draws a value from that range.
    Splitting the range into as many equal-width buckets as there are choices turns the interval lookup into
    an equi-join with about two candidates per row and a uniformly distributed join key.
    """

    def __init__(self, choices: DataFrame):
        choices = choices.filter("tickets > 0")
        self._is_small = is_broadcastable(choices)
        with_offsets, choice_count, total_weight = (
            _accumulate_weights_small
            if self._is_small
            else _accumulate_weights_distributed
        )(choices)
        self._ticket_count = max(1, total_weight)
        self._width = -(-self._ticket_count // max(1, choice_count))
        buckets_expr = f"sequence(_first_ticket DIV {self._width}, (_first_ticket + tickets - 1) DIV {self._width})"
        self._cells = with_offsets.selectExpr("*", f"explode({buckets_expr}) AS _cell")

    @classmethod
    def of_texts(cls, vocabulary: DataFrame) -> WeightedSampler:
        """Build a sampler that weights each non-null ``text`` by its row count."""
        return cls(
            vocabulary.filter("text IS NOT NULL")
            .groupBy("text")
            .agg(expr("count(*) AS tickets"))
        )

    @classmethod
    def of_weights(cls, vocabulary: DataFrame) -> WeightedSampler:
        """Build a sampler weighted by ``weight``, from rows with a non-null ``text`` and a finite, positive weight."""
        valid_rows = vocabulary.filter(
            "text IS NOT NULL AND weight > 0 AND weight < double('infinity')"
        )
        max_weight = float(valid_rows.selectExpr("coalesce(max(weight), 1)").first()[0])
        # Scale weights to integers, whose sum, unlike a floating-point one, does not depend on summation order.
        weight_expr = f"sum(ceil(weight / double('{max_weight!r}') * {_MAX_SCALED_WEIGHT})) AS tickets"
        return cls(valid_rows.groupBy("text").agg(expr(weight_expr)))

    def share_drawn(self, seed: int) -> str:
        """Return a SQL expression for the quantile of a row's draw among the sorted choices, in [0, 1)."""
        return f"({self._ticket(seed)} / {self._ticket_count})"

    def _ticket(self, seed: int) -> str:
        return random_below(self._ticket_count, seed, "text", ["row_id"])

    def draw(self, rows: DataFrame, seed: int) -> DataFrame:
        """Join each ``row_id`` to one sampled choice. Input sorted by row id stays sorted."""
        draws = rows.selectExpr("*", f"{self._ticket(seed)} AS _ticket")
        join_condition = expr(
            f"_cell = _ticket DIV {self._width} AND _ticket - _first_ticket BETWEEN 0 AND tickets - 1"
        )
        if self._is_small:
            joined = draws.join(broadcast(self._cells), join_condition)
        else:
            joined = sort_rows(draws.join(self._cells, join_condition), ["row_id"])
        return joined.drop("_ticket", "_cell", "_first_ticket", "tickets")


def generate_records(
    spark: SparkSession,
    total: int,
    shards: int = DEFAULT_SHARDS,
    seed: int = DEFAULT_SEED,
    texts: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Generate ``total`` rows of ``row_id``, ``shard`` (row id modulo ``shards``), ``number`` and ``text``.

    Numbers and texts are sampled uniformly and independently. ``texts`` is a list or a DataFrame with a
    ``text`` column; a text listed twice is twice as likely. A DataFrame without texts produces no rows.
    """
    require_positive(total=total, shards=shards)
    rows = generate_row_ids(spark, range(total))
    if isinstance(texts, DataFrame):
        rows = WeightedSampler.of_texts(texts).draw(rows, seed)
    else:
        rows = rows.selectExpr(
            "row_id", f"{random_text(_validate_texts(texts), seed, ['row_id'])} AS text"
        )
    number_expr = random_number(seed, ["row_id"])
    return rows.selectExpr(
        "row_id", f"row_id % {shards} AS shard", f"{number_expr} AS number", "text"
    )


def generate_skewed_records(
    vocabulary: DataFrame, total: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``total`` rows of ``row_id``, ``number`` and a ``text`` sampled in proportion to its ``weight``.

    Entries without a text or a finite, positive weight are ignored; if none remain, the result is empty.
    """
    require_positive(total=total)
    rows = WeightedSampler.of_weights(vocabulary).draw(
        generate_row_ids(vocabulary.sparkSession, range(total)), seed
    )
    return rows.selectExpr(
        "row_id", f"{random_number(seed, ['row_id'])} AS number", "text"
    )


def generate_random_lines(
    positions: DataFrame,
    total: int | str,
    shards: int | str,
    seed: int,
    texts: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``shard`` and ``value`` for each zero-based ``position`` of a generated file.

    ``total`` and ``shards`` are integers or column names. Files that differ in the ``by`` columns
    are generated independently.
    """
    key_cols = [*by, "_row_id"]
    line_expr = canonical_line(
        random_number(seed, key_cols),
        random_text(_validate_texts(texts), seed, key_cols),
    )
    return (
        positions.selectExpr("*", f"{shard_at('position', total, shards)} AS shard")
        .selectExpr("*", f"{row_id_at('position', 'shard', total, shards)} AS _row_id")
        .selectExpr("* EXCEPT (_row_id)", f"{line_expr} AS value")
    )


def expand_counts(df: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    """Repeat each row the number of times given in its ``count`` column, adding a zero-based ``position``.

    The result is range-partitioned by ``key`` and position. Only blocks of positions are
    shuffled, each about the size of the average count, so a skewed count is spread across tasks.
    """
    spark = df.sparkSession
    df = df.filter(f"{count} > 0")
    row_count, total = df.selectExpr(
        "greatest(count(*), 1)", f"coalesce(sum({count}), 1)"
    ).first()
    block_size = min(_LONGEST_SEQUENCE, -(-total // row_count))
    span_size = block_size * _LONGEST_SEQUENCE
    spans = df.selectExpr(
        "*", f"explode(sequence(0L, {count} - 1, {span_size}L)) AS _span"
    )
    if total > span_size:
        spans = spans.repartition(get_shuffle_partitions(spark), *key, "_span")
    blocks = spans.selectExpr(
        "*",
        f"explode(sequence(_span, least(_span + {span_size}, {count}) - 1, {block_size}L)) AS _block",
    )
    num_partitions = max(
        compute_partition_count(spark, total, ROWS_PER_TASK),
        min(row_count, spark.sparkContext.defaultParallelism),
    )
    return blocks.repartitionByRange(num_partitions, *key, "_block").selectExpr(
        "* EXCEPT (_span, _block)",
        f"explode(sequence(_block, least(_block + {block_size}, {count}) - 1)) AS position",
    )
