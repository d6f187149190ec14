from __future__ import annotations

import struct
from collections import Counter

import pytest
import xxhash

from linemill import (
    generate_file,
    generate_file_resumable,
    generate_records,
    generate_shards,
    generate_then_sort,
)
from linemill.operators import generation
from linemill.session import temporary_settings
from tests.awkward import TEXTS
from tests.model import (
    create_df,
    get_partition_sizes,
    get_physical_plan,
    sorted_lines,
    collect_tuples,
)

UNIFORM_PROBABILITIES = dict.fromkeys(range(9), 1 / 9)


def spark_hash(*values: int | str) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else struct.pack("<q", value),
            state,
        )
    return state - (state >> 63 << 64)


def test_custom_texts_are_used_unchanged(spark):
    texts = ["it's \\ ${odd}", "", " \N{COMPASS}\n"]
    assert {
        row["text"] for row in generate_records(spark, 100, texts=texts).collect()
    } == set(texts)


@pytest.mark.parametrize(
    "job", [generate_file, generate_shards, generate_file_resumable]
)
def test_invalid_arguments_are_reported_before_any_write(spark, tmp_path, job):
    output = tmp_path / "out"
    for name, args in {
        "total": (output, -1),
        "output path": (" ", 10),
        "shards": (output, 10, 0),
    }.items():
        with pytest.raises(ValueError, match=name):
            job(spark, *args)
    assert not list(tmp_path.iterdir())


def test_invalid_sort_path_fails_before_generation(spark, tmp_path):
    for sorted_path in ["", tmp_path / "generated/inside"]:
        with pytest.raises(ValueError):
            generate_then_sort(spark, tmp_path / "generated", sorted_path, 10)
    assert not list(tmp_path.iterdir())


def test_vocabulary_too_large_to_broadcast_generates_same_records(spark):
    weighted_texts = [(text, 1e308 / rank) for rank, text in enumerate(TEXTS, 1)]
    vocabulary_df = create_df(spark, weighted_texts, "text STRING, weight DOUBLE")
    broadcast_rows = collect_tuples(
        generation.generate_skewed_records(vocabulary_df, 2000)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffled_df = generation.generate_skewed_records(
            vocabulary_df.repartition(3), 2000
        )
        assert (
            "Broadcast" not in get_physical_plan(shuffled_df)
            and collect_tuples(shuffled_df) == broadcast_rows
            and len(broadcast_rows) == 2000
        )


def test_vocabulary_without_usable_texts_generates_no_records(spark):
    vocabulary_df = create_df(
        spark, [(None, 1.0), ("a", 0.0)], "text STRING, weight DOUBLE"
    )
    assert collect_tuples(generation.generate_skewed_records(vocabulary_df, 5)) == []
    assert (
        collect_tuples(
            generate_records(spark, 5, texts=vocabulary_df.filter("text IS NULL"))
        )
        == []
    )


def test_skewed_count_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(generation, "_LONGEST_SEQUENCE", 64)
    monkeypatch.setattr(generation, "ROWS_PER_TASK", 5000)
    counts = {**dict.fromkeys(range(2000), 10), 700: 20_000, 701: 0}
    expanded_df = generation.expand_counts(
        create_df(spark, counts.items(), "job BIGINT, lines BIGINT"), ["job"], "lines"
    )
    assert max(get_partition_sizes(expanded_df)) < 0.35 * sum(counts.values())
    assert Counter(collect_tuples(expanded_df.select("job", "position"))) == Counter(
        (job, position) for job, count in counts.items() for position in range(count)
    )
