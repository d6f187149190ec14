"""Connected components over a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linemill.operators.plan_facts import drop_size_estimate
from linemill.sources.workspace import checkpoint

# Number of Arrow batches a task contracts at a time: a million edges at Spark's default batch size.
_BATCHES_PER_CONTRACTION = 100
_SCHEMA = "node BIGINT, component BIGINT"


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars, pointing each node at the smallest node of its local component."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            np.stack([edges["node"], edges["component"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            endpoints = roots[endpoints]
        non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[non_root], "component": nodes[roots[non_root]]}
        )


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, given edges as two ``BIGINT`` columns.

    The smallest node of a component has no row of its own.

    Each iteration contracts every partition into stars, applies one step of pointer jumping, and repartitions
    by source node. A contracted partition has one outgoing edge per node, and edges are never grouped by
    target, so even a node with a third of all edges causes no task skew.
    Small partitions are first coalesced to about ``links_per_task`` edges, since larger partitions contract further.
    """
    pointers = checkpoint(edges).toDF("node", "component")
    pointers = pointers.coalesce(pointers.count() // links_per_task + 1)
    while True:
        stars = checkpoint(pointers.mapInArrow(_contract, _SCHEMA))
        endpoints = stars.selectExpr(
            "stack(2, node, 1, 0, component, 0, 1) AS (id, leaving, entered)"
        )
        unconverged = (
            endpoints.groupBy("id")
            .agg((F.sum("leaving") + F.max("entered")).alias("roles"))
            .filter("roles > 1")
        )
        if not unconverged.count():
            return stars
        stars = drop_size_estimate(stars)
        next_hops = stars.groupBy(col("node").alias("component")).agg(
            F.min("component").alias("onward")
        )
        with_next_hop = stars.join(next_hops, "component", "left")
        pointers = with_next_hop.selectExpr(
            "node", "coalesce(onward, component) AS component"
        ).repartition("node")
