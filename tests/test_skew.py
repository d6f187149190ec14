"""Check that operators return exact results and balance work across partitions under key skew."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, pairwise

import pytest

from linemill.operators.descents import compute_order_stats
from linemill.operators.joins import skew_aware_join
from linemill.operators.positions import SortedRows, with_preceding_aggregate
from linemill.operators.sorting import sort_rows
from linemill.session import temporary_settings
from tests.awkward import generate_edge_case_lines
from tests.model import (
    MAX_LONG,
    create_df,
    order_key,
    parse,
    get_partition_sizes,
    get_physical_plan,
    collect_tuples,
)

ROW_COUNT = 80_000


def create_skewed_df(spark, num_rows=ROW_COUNT):
    return spark.range(num_rows).selectExpr(
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 4 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_splits_hot_key_across_partitions(spark, no_broadcast, how):
    left_df = create_skewed_df(spark)
    right_df = spark.range(4, ROW_COUNT, 8).selectExpr("id AS key", "-id AS label")
    joined_df = skew_aware_join(left_df, right_df, ["key"], how)
    assert joined_df.toArrow().sort_by("id") == left_df.join(
        right_df, "key", how
    ).toArrow().sort_by("id")
    assert max(get_partition_sizes(joined_df)) < ROW_COUNT / 3


def test_join_splits_hot_keys_on_either_side(spark, no_broadcast):
    left_df = spark.range(20_000).selectExpr("IF(id % 2 = 0, 1, id) AS key", "id")
    right_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 3, id) AS key", "id AS other"
    )
    joined_df = skew_aware_join(left_df, right_df, ["key"], right_repeats=True)
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(left_df.join(right_df, "key"))
    )
    assert max(get_partition_sizes(joined_df)) < 10_000


def test_repartitions_high_fanout_rows_before_broadcast_join(spark):
    left_df = spark.range(8000).selectExpr("id DIV 80 AS key", "id")
    joined_df = skew_aware_join(
        left_df,
        spark.range(500).selectExpr("id DIV 500 AS key"),
        ["key"],
        right_repeats=True,
    )
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 40_000 and max(sizes) < 10_000


def test_join_broadcasts_small_side_without_shuffle(spark):
    plan = get_physical_plan(
        skew_aware_join(create_skewed_df(spark), spark.range(5).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_row_numbers_and_running_totals_avoid_single_partition(spark):
    rows = SortedRows(
        sort_rows(spark.range(3000).selectExpr("2999 - id AS id"), ["id"]),
        before="id % 5",
    )
    weights = [index % 5 for index in range(3000)]
    totals_df = rows.with_totals_before().select("line_no", "id", "before")
    assert (rows.count, rows.total("before")) == (3000, sum(weights))
    assert collect_tuples(totals_df) == list(
        zip(range(1, 3001), range(3000), accumulate(weights, initial=0))
    )
    assert "Exchange" not in get_physical_plan(
        rows.numbered()
    ) and "SinglePartition" not in get_physical_plan(totals_df)


def test_sorted_rows_handles_empty_input(spark):
    rows = SortedRows(sort_rows(spark.range(9).filter("id < 0"), ["id"]), before="id")
    assert (
        rows.count,
        collect_tuples(rows.numbered()),
        collect_tuples(rows.with_totals_before()),
    ) == (0, [], [])


@pytest.mark.parametrize(("aggregate", "default"), [("sum", "0"), ("max", "NULL")])
def test_preceding_aggregate_splits_hot_key_across_partitions(
    spark, aggregate, default
):
    df = (
        create_skewed_df(spark, 8000)
        .filter("key IS NOT NULL")
        .selectExpr("*", "hash(id) % 1000 AS amount")
    )
    actual_df = with_preceding_aggregate(
        sort_rows(df, ["key", "id"]), "earlier", aggregate, "amount", ["key"]
    )
    window = (
        "PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_df = df.selectExpr(
        "*", f"coalesce({aggregate}(amount) OVER ({window}), {default})"
    )
    assert collect_tuples(actual_df) == sorted(collect_tuples(expected_df))
    assert max(get_partition_sizes(actual_df)) < 1500


@pytest.mark.parametrize(
    ("as_read", "shuffled"), [(False, True), (True, False), (True, True)]
)
def test_detects_out_of_order_records_across_blocks_batches_and_gaps(
    spark, as_read, shuffled
):
    rng = random.Random(1)
    line_numbers = {
        1: range(-500, 17_000),
        2: range(17_000, 17_200),
        3: range(5, MAX_LONG, 2**55),
    }
    files = {
        file: list(zip(numbers, generate_edge_case_lines(rng, len(numbers))))
        for file, numbers in line_numbers.items()
    }
    files[4] = [(1, "junk")]
    expected = []
    for file, lines in files.items():
        records = [(line_no, parse(line)) for line_no, line in lines if parse(line)]
        descents = [
            line_no
            for (_, previous), (line_no, record) in pairwise(records)
            if order_key(record) < order_key(previous)
        ]
        checksum = sum(
            zlib.crc32("{}. {}".format(*record).encode()) for _, record in records
        )
        expected.append(
            (
                file,
                len(lines),
                len(records),
                len(descents),
                min(descents, default=None),
                checksum,
            )
        )
    rows = [(file, *line) for file, lines in files.items() for line in lines]
    lines_df = create_df(
        spark,
        rng.sample(rows, len(rows)) if shuffled else rows,
        "file BIGINT, line_no BIGINT, value STRING",
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 333}
    ):
        assert (
            sorted(collect_tuples(compute_order_stats(lines_df, ["file"], as_read)))
            == expected
        )
