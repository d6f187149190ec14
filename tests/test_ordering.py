from __future__ import annotations

import random
from itertools import groupby

import pytest

from linemill import sort_records, sort_within_shards
from linemill.functions.ordering import record_key
from linemill.operators import bisection
from linemill.operators.bisection import (
    bucketize_records,
    sample_key_bounds,
    with_key_range,
)
from linemill.operators.plan_facts import has_repeatable_order
from linemill.operators.records import RECORD_SCHEMA
from linemill.session import temporary_settings
from tests.awkward import generate_edge_case_records
from tests.model import (
    create_df,
    order_key,
    get_partition_sizes,
    get_physical_plan,
    collect_tuples,
)

SORTED_RECORDS = [
    *[(9, ""), (8, "10"), (7, "9")],
    *[(-3, "Apple"), (2, "Apple"), (2, "Apple"), (10, "Apple")],
    *[(1, "B"), (6, "a"), (5, "a b"), (4, "ab"), (3, "\xe9")],
    *[(2, "\N{GRINNING FACE}"), (1, "\N{FULLWIDTH TILDE}")],
]


def test_sorts_by_text_then_number_and_utf8_order_differs_only_above_surrogates(spark):
    records_df = create_df(
        spark,
        random.Random(1).sample(SORTED_RECORDS, len(SORTED_RECORDS)),
        RECORD_SCHEMA,
    )
    assert collect_tuples(sort_records(records_df)) == SORTED_RECORDS
    assert collect_tuples(sort_records(records_df, "utf8")) == [
        *SORTED_RECORDS[:-2],
        SORTED_RECORDS[-1],
        SORTED_RECORDS[-2],
    ]
    with pytest.raises(ValueError, match="order"):
        sort_records(records_df, "locale")


def test_sorts_random_text_in_utf16_order_and_preserves_values(spark):
    rng = random.Random(2)
    code_points = [
        0,
        0x7F,
        0x80,
        0xEE,
        0xEF,
        0xF5,
        0x7FF,
        0x800,
        0xD7FF,
        0xE000,
        0xEFFF,
        0xF000,
        0xFFFF,
        0x10000,
        0x10FFFF,
    ]
    records = [
        (
            rng.randrange(-2, 2),
            "".join(map(chr, rng.choices(code_points, k=rng.randrange(6)))),
        )
        for _ in range(5000)
    ]
    assert collect_tuples(
        sort_records(create_df(spark, records, RECORD_SCHEMA))
    ) == sorted(records, key=order_key)


def test_sort_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        sort_records(spark.range(9).selectExpr("id AS number", "string(id) AS text"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_sort_balances_duplicates_across_partitions(spark):
    records_df = spark.range(0, 64_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 7, id) AS number", "'same' AS text"
    )
    assert max(get_partition_sizes(sort_records(records_df))) < 1.5 * 64_000 / 8


def test_sort_balances_contiguous_duplicates_with_aqe_coalescing(spark):
    records_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "greatest(id, 300000) AS number", "sha1(string(number)) AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}
    ):
        assert max(get_partition_sizes(sort_records(records_df))) < 1.5 * 600_000 / 8


def test_row_order_is_repeatable_for_scans_but_not_after_shuffles(spark, small_tables):
    df = spark.read.parquet(f"{small_tables}/raw_lines.parquet").filter("line_no > 1")
    assert has_repeatable_order(df) and has_repeatable_order(df.union(df))
    assert not any(
        map(
            has_repeatable_order,
            [df.distinct(), df.repartition(3), df.union(df.repartition(3))],
        )
    )


def test_sorts_within_partitions_without_extra_shuffle(spark):
    records_df = create_df(
        spark, generate_edge_case_records(random.Random(4), 500), RECORD_SCHEMA
    ).repartition(4)
    sharded_df = records_df.selectExpr("spark_partition_id() AS shard", "*")
    sorted_df = sort_within_shards(sharded_df)
    assert get_physical_plan(sorted_df).count("Exchange") == get_physical_plan(
        sharded_df
    ).count("Exchange")
    assert collect_tuples(sorted_df) == sorted(
        collect_tuples(sharded_df), key=lambda row: (row[0], order_key(row[1:]))
    )


def test_sorts_large_shard_across_partitions(spark):
    records_df = spark.range(16_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 7) AS shard", "-id AS number", "'t' AS text"
    )
    sorted_df = sort_within_shards(records_df, "shard")
    assert max(get_partition_sizes(sorted_df)) < 1.5 * 16_000 / 8
    assert [
        shard for shard, _ in groupby(row[0] for row in collect_tuples(sorted_df))
    ] == list(range(7))


@pytest.mark.parametrize(
    "bounds", [[], SORTED_RECORDS[5:6], SORTED_RECORDS[:8], SORTED_RECORDS], ids=len
)
def test_bucketize_counts_bounds_at_or_below_each_record(spark, bounds):
    keys_df = create_df(spark, SORTED_RECORDS, RECORD_SCHEMA).selectExpr(
        f"{record_key()} AS key"
    )
    buckets_df = bucketize_records(keys_df, "key", bounds, "reached").drop("key")
    assert collect_tuples(buckets_df) == [
        (sum(order_key(bound) <= order_key(record) for bound in bounds),)
        for record in SORTED_RECORDS
    ]


@pytest.mark.parametrize(
    ("shared", "room", "ranges"),
    [(52, 1 << 20, 16), (5000, 1 << 20, 16), (5000, 30_000, 4)],
)
def test_sampled_bounds_balance_ranges_with_long_common_prefix(
    spark, monkeypatch, shared, room, ranges
):
    monkeypatch.setattr(bisection, "_MOST_BOUND_BYTES", room)
    text_expr = f"concat(repeat('u', {shared}), IF(id % 3 = 0, '', concat(md5(string(id)), repeat('z', 300)))) AS text"
    records_df = spark.range(6000).selectExpr("id AS number", text_expr)
    bounds = sample_key_bounds(records_df, 16, 6000)
    sizes = [
        count
        for _, count in collect_tuples(
            with_key_range(records_df, bounds).groupBy("key_range").count()
        )
    ]
    assert len(sizes) >= ranges and max(sizes) < 1.5 * 6000 / ranges
    assert sum(len(text) for _, text in bounds) <= min(room, 15 * 2 * shared)
