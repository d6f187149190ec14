"""Test estimates and learned models against exact results computed in pure Python."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from linemill import scan_lines
from linemill.jobs.lookalike import generate_lookalike, learn_profile
from linemill.jobs.position_model import learn_positions, predict_positions
from linemill.operators import estimates
from linemill.operators.records import RECORD_SCHEMA
from linemill.operators.selection import select_percentile_records
from linemill.plans import estimating, generating, searching
from tests.model import (
    MAX_LONG,
    assert_frequencies,
    create_df,
    order_key,
    parse,
    parse_records,
    rows_shuffled,
    stored_lines,
    read_table_rows,
    collect_tuples,
    write_file,
)


def read_input_records(tables: str) -> list[tuple[int, str]]:
    return parse_records(row["value"] for row in read_table_rows(tables, "raw_lines"))


def assert_balanced_boundaries(
    boundaries: list[tuple],
    records: list[tuple[int, str]],
    num_ranges: int,
    tolerance: float,
) -> None:
    keys = sorted(map(order_key, records))
    assert [boundary[0] for boundary in boundaries] == list(range(1, num_ranges))
    assert [boundary[1:] for boundary in boundaries] == sorted(
        (boundary[1:] for boundary in boundaries), key=order_key
    )
    for boundary_no, *record in boundaries:
        start = bisect_left(keys, order_key(record))
        end = bisect_right(keys, order_key(record))
        assert start < end
        assert start <= (boundary_no / num_ranges + tolerance) * len(keys) and end >= (
            boundary_no / num_ranges - tolerance
        ) * len(keys)


def assert_heavy_hitters(reported: list[tuple], records: list[tuple[int, str]]) -> None:
    numbers_by_text = defaultdict(list)
    for number, text in records:
        numbers_by_text[text].append(number)
    assert {
        text
        for text, numbers in numbers_by_text.items()
        if len(numbers) >= 0.01 * len(records)
    } <= {row[0] for row in reported}
    for text, approx_count, median in reported:
        numbers = numbers_by_text[text]
        assert len(numbers) >= 0.005 * len(records) and abs(
            approx_count - len(numbers)
        ) <= 0.005 * len(records)
        assert median in numbers
        assert max(
            sum(number < median for number in numbers),
            sum(number > median for number in numbers),
        ) <= 0.52 * len(numbers)


def test_split_keys_produce_balanced_ranges(spark, tables):
    assert_balanced_boundaries(
        sorted(collect_tuples(estimating.approx_split_keys(spark, tables))),
        read_input_records(tables),
        64,
        0.005,
    )


def test_finds_heavy_hitters(spark, tables):
    assert_heavy_hitters(
        collect_tuples(estimating.approx_heavy_texts(spark, tables)),
        read_input_records(tables),
    )


def test_estimates_on_large_skewed_input_are_independent_of_partitioning_and_limit_shuffle(
    spark,
):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 7 = 0 THEN '' ELSE string(id % 5000) END AS text"
    dfs = [
        spark.range(0, 600_000, 1, num_partitions).selectExpr(
            f"{MAX_LONG} - id AS number", text_expr
        )
        for num_partitions in (2, 7)
    ]
    records = list(zip(*dfs[0].toArrow().to_pydict().values()))
    with rows_shuffled(spark) as shuffle_counts:
        boundaries, other_boundaries = (
            sorted(collect_tuples(estimates.approx_split_keys(df))) for df in dfs
        )
        for df in dfs:
            assert_heavy_hitters(
                collect_tuples(estimates.approx_heavy_texts(df)), records
            )
        percentiles = sorted(collect_tuples(select_percentile_records(dfs[0])))
    assert_balanced_boundaries(boundaries, records, 64, 0)
    assert boundaries == other_boundaries and sum(shuffle_counts) < 600_000 / 2
    assert [row[2:] for row in percentiles[1:]] == sorted(records, key=order_key)[
        5999::6000
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    landed_at_by_file = {
        file["file_id"]: file["landed_at"]
        for file in read_table_rows(tables, "input_files")
    }
    records_by_day = defaultdict(list)
    for line in read_table_rows(tables, "raw_lines"):
        if record := parse(line["value"]):
            landed_at = landed_at_by_file.get(line["file_id"])
            records_by_day[
                landed_at.date().isoformat() if landed_at else "unknown"
            ].append(record)
            records_by_day["all"].append(record)
    rows = collect_tuples(estimating.approx_distinct_counts(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(records)) for day, records in records_by_day.items()
    )
    for day, _, distinct_texts, distinct_records in rows:
        assert distinct_texts == pytest.approx(
            len({text for _, text in records_by_day[day]}), rel=0.05, abs=2
        )
        assert distinct_records == pytest.approx(
            len(set(records_by_day[day])), rel=0.05, abs=2
        )


def test_estimates_on_empty_input(spark):
    empty_df = (
        spark.range(3)
        .filter("id < 0")
        .selectExpr("id AS number", "'' AS text", "'' AS day")
    )
    assert (
        collect_tuples(estimates.approx_split_keys(empty_df))
        == collect_tuples(estimates.approx_heavy_texts(empty_df))
        == []
    )
    assert collect_tuples(estimates.approx_distinct_counts(empty_df, "day")) == [
        ("all", 0, 0, 0)
    ]


def test_preview_is_sorted_one_percent_sample_of_valid_lines(spark, tables):
    parsed_lines = {
        (row["file_id"], row["line_no"]): parse(row["value"])
        for row in read_table_rows(tables, "raw_lines")
    }
    records = {line_key: record for line_key, record in parsed_lines.items() if record}
    rows = sorted(
        collect_tuples(estimating.sample_sorted_preview(spark, tables)),
        key=lambda row: row[2],
    )
    sampled_keys = sorted(
        {row[:2] for row in rows},
        key=lambda line_key: (order_key(records[line_key]), line_key),
    )
    assert rows == [
        (*line_key, line_no, "{}. {}".format(*records[line_key]))
        for line_no, line_key in enumerate(sampled_keys, 1)
    ]
    for file_id in [None, *{line_key[0] for line_key in records}]:
        is_sampled = [
            line_key in sampled_keys
            for line_key in records
            if file_id in (None, line_key[0])
        ]
        assert_frequencies(is_sampled, {True: 0.01, False: 0.99})


def test_sample_is_independent_of_partitioning(spark):
    samples = [
        estimates.sample_rows(spark.range(0, 9000, 1, num_partitions), 0.1, ["id"])
        for num_partitions in (1, 7)
    ]
    assert collect_tuples(samples[0]) == collect_tuples(samples[1]) != []


def test_predicted_ranges_contain_true_positions(spark, tables):
    typed_records = (
        (row["number"], row["text"]) for row in read_table_rows(tables, "typed_records")
    )
    keys = sorted(order_key(record) for record in typed_records if None not in record)
    true_positions = {
        row["lookup_id"]: 1 + bisect_left(keys, order_key((row["number"], row["text"])))
        for row in read_table_rows(tables, "lookups")
        if row["lookup_kind"] == "point" and None not in (row["number"], row["text"])
    }
    rows = collect_tuples(searching.learned_position_index(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(true_positions)
    for lookup_id, predicted, low, high in rows:
        assert (
            1 <= low <= predicted <= high <= len(keys) + 1
            and low <= true_positions[lookup_id] <= high
        )
    assert (
        mean(
            abs(predicted - true_positions[lookup_id])
            for lookup_id, predicted, *_ in rows
        )
        <= 1 + len(keys) / 100
    )
    assert mean(high - low + 1 for *_, low, high in rows) <= 2 + len(keys) / 20


def test_model_is_compact_independent_of_partitioning_and_interpolates_unseen_keys(
    spark, tmp_path
):
    models = []
    for num_partitions in (2, 7):
        learn_positions(
            spark.range(0, 450_000, 1, num_partitions).selectExpr(
                "id * 2 AS number", "'even' AS text"
            ),
            tmp_path,
        )
        models.append(spark.read.parquet(str(tmp_path)).collect())
    assert models[0] == models[1] and sum(map(len, models[0])) <= 1000
    unseen_df = spark.range(0, 50_000, 37).selectExpr(
        "id + 2 AS truth", "id * 2 + 1 AS number", "'even' AS text"
    )
    rows = collect_tuples(predict_positions(unseen_df, tmp_path))
    assert all(low <= true_position <= high for true_position, _, low, high in rows)
    assert (
        mean(abs(predicted - true_position) for true_position, predicted, *_ in rows)
        < 1
    )


@pytest.mark.parametrize(
    "text", ["rpad(id + 1000, 70000, 'x')", "lpad(id + 1000, 70000, 'x')"]
)
def test_model_respects_size_limit_with_long_texts(spark, tmp_path, text):
    records_df = spark.range(300).selectExpr(
        "id + 1 AS truth", "0L AS number", f"{text} AS text"
    )
    learn_positions(records_df, tmp_path, max_bytes=200_000)
    assert (
        spark.read.parquet(str(tmp_path)).selectExpr("sum(length(text))").first()[0]
        <= 200_000
    )
    rows = collect_tuples(predict_positions(records_df, tmp_path))
    assert all(
        low <= true_position <= high <= low + (3 if text.startswith("rpad") else 160)
        for true_position, _, low, high in rows
    )


def test_model_trained_on_empty_input_predicts_first_position(spark, tmp_path):
    key_df = create_df(spark, [(1, "a")], RECORD_SCHEMA)
    learn_positions(key_df.limit(0), tmp_path)
    assert collect_tuples(predict_positions(key_df, tmp_path)) == [(1, 1, 1)]


def compute_ks_statistic(first: list[int], second: list[int]) -> float:
    first, second = sorted(first), sorted(second)
    return max(
        abs(bisect_right(first, x) / len(first) - bisect_right(second, x) / len(second))
        for x in first + second
    )


def assert_similar_distributions(
    real_lines: list[str | None], synthetic_lines: list[str]
) -> None:
    real = parse_records(real_lines)
    synthetic = parse_records(synthetic_lines)
    tolerance = 0.01 + 3 / math.sqrt(len(real))
    assert len(synthetic_lines) == len(real_lines) and abs(
        len(synthetic) - len(real)
    ) <= tolerance * len(real_lines)
    real_counts, synthetic_counts = (
        Counter(text for _, text in records) for records in (real, synthetic)
    )
    for text in real_counts | synthetic_counts:
        assert (
            abs(real_counts[text] / len(real) - synthetic_counts[text] / len(synthetic))
            <= tolerance
        )
    for get_feature in (lambda record: record[0], lambda record: len(record[1])):
        assert (
            compute_ks_statistic(
                list(map(get_feature, real)), list(map(get_feature, synthetic))
            )
            <= tolerance
        )
    singletons = {record for record, count in Counter(real).items() if count == 1}
    assert len(singletons.intersection(synthetic)) <= 0.05 * len(singletons)


def test_synthetic_data_matches_input_distribution_without_copying_records(
    spark, tables
):
    rows = sorted(collect_tuples(generating.learned_lookalike_file(spark, tables)))
    assert [line_no for line_no, _ in rows] == list(range(1, len(rows) + 1))
    assert_similar_distributions(
        [row["value"] for row in read_table_rows(tables, "raw_lines")],
        [value for _, value in rows],
    )


@pytest.mark.parametrize(
    ("numbers", "texts"), [(100, 1), (10_000, 1), (500, 20), (150_000, 3)]
)
def test_synthetic_data_does_not_copy_densely_numbered_records(
    spark, tmp_path, numbers, texts
):
    lines = [
        f"{number}. Line {text}"
        for text in range(texts)
        for number in range(1, numbers + 1)
    ] + ["junk"] * 9
    learn_profile(
        scan_lines(spark, write_file(tmp_path / "real", lines)), tmp_path / "profile"
    )
    generate_lookalike(spark, tmp_path / "profile", tmp_path / "made")
    assert_similar_distributions(lines, stored_lines(tmp_path / "made"))


def test_profile_omits_rare_texts_and_generation_is_deterministic(spark, tmp_path):
    rng = random.Random(1)
    lines = [f"7. rare text {rng.random()}" for _ in range(3000)]
    learn_profile(create_df(spark, zip(lines), "value STRING"), tmp_path / "profile")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "profile/shapes")).select("text").distinct()
    ) == [(None,)]
    for name in ("first", "second"):
        generate_lookalike(spark, tmp_path / "profile", tmp_path / name)
    assert stored_lines(tmp_path / "first") == stored_lines(tmp_path / "second")
    assert_similar_distributions(lines, stored_lines(tmp_path / "first"))
