from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from linemill.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

TREE = ShardTree.regular(2, 2, 4)
KEYS = 60_000


def shards_under(spark, *trees):
    shards_df = spark.range(KEYS).select(
        *(tree.shard_of("id").alias(f"tree{i}") for i, tree in enumerate(trees))
    )
    return [np.asarray(column) for column in shards_df.toArrow().columns]


def compute_reference_shard(tree, key):
    def select_node(weights):
        def compute_rendezvous_score(name):
            hash_value = xxh64_intdigest(
                name.encode(), xxh64_intdigest(key.to_bytes(8, "little"), 42)
            )
            return math.log(((hash_value >> 11) + 1) / 2**53) / weights[name]

        return max(filter(weights.get, weights), key=compute_rendezvous_score)

    region = select_node(
        {
            name: sum(sum(rack.values()) for rack in racks.values())
            for name, racks in tree.regions.items()
        }
    )
    racks = {f"{region}/{name}": rack for name, rack in tree.regions[region].items()}
    rack = racks[
        select_node({name: sum(rack.values()) for name, rack in racks.items()})
    ]
    return int(select_node({f"#{shard}": weight for shard, weight in rack.items()})[1:])


def test_shards_match_reference_tree_traversal(spark):
    tree = (
        TREE.with_shard("region-0", "rack-1", 5, 3.5)
        .with_shard("region-1", "rack-0", 9, 0)
        .with_shard("x", "y", 20)
    )
    assert shards_under(spark, tree)[0].tolist() == [
        compute_reference_shard(tree, key) for key in range(KEYS)
    ]


def test_duplicate_keys_are_assigned_slots_in_partition_order(spark):
    texts = ["c", HUGE_TEXT, "b", "a"]
    documents_df = spark.createDataFrame(
        [(7, text) for text in texts], "doc_id BIGINT, text STRING"
    )
    assert sorted(
        (row["slot"], row["text"])
        for row in assign_shards(documents_df, TREE).collect()
    ) == list(enumerate(texts))


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        {
            "north": {"a": {0: 1, 1: 4}, "b": {2: 2, 3: 0}},
            "south": {"a": {4: 3}, "idle": {}},
            "west": {},
        }
    )
    (shards,) = shards_under(spark, tree)
    assert np.bincount(shards) / KEYS == pytest.approx(
        [0.1, 0.4, 0.2, 0, 0.3], rel=0.04
    )


def test_adding_region_moves_keys_only_to_new_shard(spark):
    before, after = shards_under(spark, TREE, TREE.with_shard("new", "rack", 16))
    assert set(after[before != after]) == {16} and set(before[before != after]) == set(
        range(16)
    )
    assert np.mean(before != after) == pytest.approx(1 / 17, rel=0.06)


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    before, after = shards_under(
        spark, TREE, TREE.with_shard("region-0", "rack-0", 0, weight=5)
    )
    moves = set(zip(before[before != after], after[before != after]))
    assert moves and all(
        new == 0 or new < 4 <= old or new < 8 <= old for old, new in moves
    )


def test_slots_are_contiguous_with_edge_case_rows_and_skewed_key(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *((doc_id, "x") for doc_id in range(600)),
        *[(7, "copy")] * 300,
        (None, "x"),
    ]
    sharded_rows = assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows)), TREE
    ).collect()
    shard_sizes = Counter(row["shard"] for row in sharded_rows)
    assignments = {(row["shard"], row["slot"]) for row in sharded_rows}
    assert assignments == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert len({row[:1] + (row["shard"],) for row in sharded_rows}) == 601
    assert all(
        sharded_rows[0][name] == name for name in CONFLICTING_COLUMNS if name != "shard"
    )


def test_written_shards_do_not_depend_on_partitioning(spark, tmp_path):
    write_shards(spark.range(500).repartition(7), TREE, tmp_path / "out", key="id")
    written_df = spark.read.parquet(str(tmp_path / "out")).select("id", "shard", "slot")
    assert sorted(written_df.collect()) == sorted(
        assign_shards(spark.range(500), TREE, key="id").collect()
    )


def test_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "racks", [{}, {"a": {0: 0}}, {"a": {0: 1, 1: -1}}, {"a": {0: 1}, "b": {0: 1}}]
)
def test_rejects_invalid_trees(racks):
    with pytest.raises(ValueError):
        ShardTree({"region": racks})
