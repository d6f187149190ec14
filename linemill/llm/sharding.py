"""Shard assignment using hierarchical weighted rendezvous hashing.

A key is routed from the root through a region and a rack to a shard. At each level, every child is
scored as ``ln(u) / weight``, where ``u`` is a hash of the key and the child's name, and the highest
score is selected. A child is therefore selected in proportion to its weight, and its score is independent
of its siblings: when weights change, keys move only into, out of or within the subtrees that changed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from linemill.arguments import PathLike, require_positive
from linemill.operators.positions import SortedRows
from linemill.sources.parquet import write_table

_LEVEL_TYPE = "ARRAY<ARRAY<STRUCT<name: STRING, weight: DOUBLE, node: INT>>>"


@dataclass(frozen=True)
class ShardTree:
    """Shard topology and weights: ``{region: {rack: {shard number: weight}}}``.

    The weight of a rack or region is the sum of its shard weights. Weight 0 drains a shard.
    """

    regions: Mapping[str, Mapping[str, Mapping[int, float]]]

    def __post_init__(self) -> None:
        shards = [
            shard
            for racks in self.regions.values()
            for rack in racks.values()
            for shard in rack.items()
        ]
        if len(dict(shards)) < len(shards):
            raise ValueError("a shard number occurs twice in the tree")
        if not all(0 <= weight < math.inf for _, weight in shards) or not any(
            weight for _, weight in shards
        ):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a uniform tree of ``regions * racks * shards`` equally weighted shards, numbered from 0."""
        require_positive(regions=regions, racks=racks, shards=shards)
        shard_ids = iter(range(regions * racks * shards))

        def build_region() -> dict[str, dict[int, float]]:
            return {
                f"rack-{rack}": {next(shard_ids): 1.0 for _ in range(shards)}
                for rack in range(racks)
            }

        return cls({f"region-{region}": build_region() for region in range(regions)})

    def with_shard(
        self, region: str, rack: str, shard: int, weight: float = 1.0
    ) -> ShardTree:
        """Return a copy of the tree with a shard added or reweighted.

        Adding a shard in a new region moves keys to it from all other shards, and no other keys move.
        Adding one to an existing region routes more keys to that region, spread across all its shards.
        """
        racks = self.regions.get(region, {})
        return ShardTree(
            {
                **self.regions,
                region: {**racks, rack: {**racks.get(rack, {}), shard: weight}},
            }
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard for a key, determined by its value, its type and the tree. Null is a valid key."""
        node = lit(0)
        for level in self._levels():
            children = get(from_json(lit(json.dumps(level)), _LEVEL_TYPE), node)
            scores = transform(
                children,
                lambda child: struct(_draw(key, child), child["node"].alias("node")),
            )
            node = array_max(scores)["node"]
        return node

    def _levels(self) -> tuple[list, list, list]:
        """Return the children of the root, each region and each rack. ``node`` is a child's index in the next level."""
        root_level = [[]]
        region_level = []
        rack_level = []
        for region, racks in self.regions.items():
            siblings = []
            for rack, shards in racks.items():
                siblings.append(
                    {
                        "name": f"{region}/{rack}",
                        "weight": sum(shards.values()),
                        "node": len(rack_level),
                    }
                )
                rack_level.append(
                    [
                        {"name": f"#{shard}", "weight": shards[shard], "node": shard}
                        for shard in shards
                    ]
                )
            weight = sum(rack["weight"] for rack in siblings)
            root_level[0].append(
                {"name": region, "weight": weight, "node": len(region_level)}
            )
            region_level.append(siblings)
        return root_level, region_level, rack_level


def _draw(key: Column | str, child: Column) -> Column:
    """Compute a child's rendezvous hash score. A zero-weight child scores null, which ranks below any number."""
    uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 11) + 1) / 2.0**53
    return try_divide(log(uniform), child["weight"])


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, replacing existing columns with those names.

    Slots are consecutive from 0 and ordered by a hash of the key, so each shard is a reproducible
    permutation of its rows. Rows with equal keys, including null, get adjacent slots in the same shard,
    ordered by input partition; their order within a partition is unspecified. Only the key is inspected,
    so texts of any length pass through unchanged. Empty input produces empty output.

    Slots are assigned in parallel: rows are range-partitioned across shards, within shards, and even
    within a skewed key. Only per-partition counts and per-shard start offsets are collected.
    """
    sharded_df = df.select(
        tree.shard_of(key).alias("shard"),
        xxhash64(key).alias("rank"),
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    sort_cols = ["shard", "rank", "origin"]
    indexed_df = SortedRows(
        sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ).numbered("position")
    offsets_df = indexed_df.groupBy("shard").agg(F.min("position").alias("first"))
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first"))
    )
    return (
        indexed_df.join(broadcast(offsets_df), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: PathLike, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet, with a ``shard=<number>`` partition directory for each non-empty shard."""
    write_table(
        assign_shards(df, tree, key).sortWithinPartitions("shard", "slot"),
        path,
        by=["shard"],
    )
