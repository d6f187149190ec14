"""Distributed list ranking: prefix sums over linked lists without collecting the links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from linemill.arguments import require_positive
from linemill.llm.frames import spread_join, checkpoint_and_cleanup
from linemill.operators.plan_facts import drop_size_estimate
from linemill.session import MAX_PARTITIONS

# Number of Arrow batches a task contracts at a time: 80,000 elements at Spark's default batch size.
_BATCHES_PER_CONTRACTION = 8


def rank_lists(
    elements: DataFrame, weight_columns: Sequence[str], elements_per_task: int = 1 << 16
) -> DataFrame:
    """Return each ``element`` with every weight column replaced by its exclusive prefix sum along the list.

    ``elements`` must contain a unique ``element`` id, a ``next`` pointer (null at the tail) and the weight columns,
    all ``BIGINT``. Lists must not contain cycles.

    Each task contracts its local sublists into single elements. These are then repartitioned by a hash of one of
    their two links, which co-locates the endpoints of a third of all links, and the process repeats. Once fewer than
    ``elements_per_task`` remain, a single task finishes the contraction and the sums are propagated back through the
    levels. In total, the rounds shuffle three times the number of elements left after the first round, so
    co-locating adjacent elements in the input reduces the cost.
    """
    require_positive(elements_per_task=elements_per_task)
    sum_fields = "".join(
        f", {name} BIGINT, through_{name} BIGINT" for name in weight_columns
    )
    schema = f"element BIGINT, head BIGINT, next BIGINT, is_last BOOLEAN{sum_fields}"

    def contract_sublists(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _rank_sublists(pa.concat_batches(chunk), weight_columns)
            for chunk in batched(batches, _BATCHES_PER_CONTRACTION)
        )

    levels = []
    elements = elements.select("element", "next", *weight_columns)
    for level in count():
        levels.append(
            checkpoint_and_cleanup(elements.mapInArrow(contract_sublists, schema))
        )
        total_exprs = (f"through_{name} AS {name}" for name in weight_columns)
        elements = (
            levels[-1]
            .where("is_last")
            .selectExpr("head AS element", "next", *total_exprs)
        )
        num_elements, num_links = elements.selectExpr("count(*)", "count(next)").first()
        if not num_links:
            break
        keyed = elements.selectExpr(
            "*", f"least(xxhash64({level}, element), xxhash64({level}, next)) AS link"
        )
        num_partitions = min(MAX_PARTITIONS, num_elements // elements_per_task + 1)
        partitioned = (
            keyed.repartition(num_partitions, "link")
            if num_partitions > 1
            else keyed.coalesce(1)
        )
        elements = partitioned.sortWithinPartitions("link", "element")

    ranks = levels.pop().select("element", *weight_columns)
    while levels:
        head_offsets = drop_size_estimate(ranks).toDF(
            "head", *(f"before_{name}" for name in weight_columns)
        )
        prefix_sum_exprs = (
            f"before_{name} + {name} AS {name}" for name in weight_columns
        )
        sublists = levels.pop().select("element", "head", *weight_columns)
        ranks = spread_join(sublists, head_offsets, ["head"]).selectExpr(
            "element", *prefix_sum_exprs
        )
        ranks = checkpoint_and_cleanup(ranks) if levels else ranks
    return ranks


def _rank_sublists(
    elements: pa.RecordBatch, weight_columns: Sequence[str]
) -> pa.RecordBatch:
    """Return each element's sublist ``head`` and its exclusive and inclusive (``through_*``) prefix sums from that head."""
    successors = pd.Index(elements["element"]).get_indexer(
        elements["next"].fill_null(0)
    )
    is_last = (successors < 0) | np.asarray(elements["next"].is_null())
    weights = np.column_stack([elements[name] for name in weight_columns])
    heads = np.arange(len(weights))
    prefix_sums = np.zeros_like(weights)
    heads[successors[~is_last]], prefix_sums[successors[~is_last]] = (
        np.flatnonzero(~is_last),
        weights[~is_last],
    )
    is_head = heads == np.arange(len(weights))
    for _ in range(len(weights).bit_length()):
        heads, prefix_sums = heads[heads], prefix_sums + prefix_sums[heads]
    if not is_head[heads].all():
        raise ValueError("a list runs in a circle")

    columns = {
        "element": elements["element"],
        "head": elements["element"].take(heads),
        "next": elements["next"],
    }
    columns["is_last"] = is_last
    for name, prefix_sum, weight in zip(weight_columns, prefix_sums.T, weights.T):
        columns |= {name: prefix_sum, f"through_{name}": prefix_sum + weight}
    return pa.record_batch(columns)
