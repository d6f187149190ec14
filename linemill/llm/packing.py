"""Pack document chunks into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with room for exactly ``g`` more tokens. Each chunk is placed
to minimize the sum of ``N(g)^2`` (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing"). This keeps all gap sizes available, so most chunks find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, desc, pmod, struct, xxhash64

from linemill.arguments import require_positive
from linemill.llm.arrays import split_batches_by_key
from linemill.sources.workspace import checkpoint

_LAST_RESORT, _NO_SEQUENCE = 1 << 40, 1 << 50


class SumOfSquaresPacker:
    """Online bin packer that places one chunk at a time, breaking ties by best fit.

    A new sequence is opened only when a chunk fits in no open one. The published algorithm also opens
    sequences just to keep gap sizes available, but a finite input would never fill those gaps.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequence_count = 0
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares from removing or adding a sequence with a given gap size.
        # Full sequences are not counted.
        self._on_leaving = np.full(capacity + 1, _NO_SEQUENCE)
        self._on_arriving = np.ones(capacity + 1, np.int64)
        self._on_leaving[capacity], self._on_arriving[0] = _LAST_RESORT, 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence id and the chunk's offset within it."""
        remaining = int(
            (
                self._on_leaving[length:]
                + self._on_arriving[: self.capacity + 1 - length]
            ).argmin()
        )
        gap = remaining + length
        if gap == self.capacity:
            sequence_id = self.sequence_count
            self.sequence_count += 1
        else:
            sequence_id = self._open[gap].pop()
            self._recount(gap)
        if remaining:
            self._open[remaining].append(sequence_id)
            self._recount(remaining)
        return sequence_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._on_leaving[gap] = 1 - 2 * count if count else _NO_SEQUENCE
        self._on_arriving[gap] = 1 + 2 * count


def pack_pieces(
    chunks: DataFrame, capacity: int = 2048, pool_pieces: int = 16_384
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, replacing existing columns with those names.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``, as returned by
    :func:`~linemill.llm.tokenizing.tokenize_into_chunks`. Offsets start at 0 and leave no gaps. Every row is
    placed, including duplicates and rows with a null ``doc_id``. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``. Chunks of equal length are placed in ``doc_id`` order. Empty input gives an empty result.

    Chunks are hash-partitioned into pools, each with about ``pool_pieces`` chunks shorter than ``capacity``. Each
    pool is packed independently, longest first, and leaves about one partially filled sequence.
    """
    require_positive(capacity=capacity, pool_pieces=pool_pieces)
    checkpointed = checkpoint(chunks.drop("sequence_id", "offset"))
    short_count, invalid_count = checkpointed.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have a length from 1 to {capacity}"
        )
    pool_count = max(1, -(-short_count // pool_pieces))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, packer = None, None
        for pool_id, batch in split_batches_by_key(batches, "pool"):
            if pool_id != current_pool_id:
                current_pool_id, packer = pool_id, SumOfSquaresPacker(capacity)
            local_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()]
            ).T
            sequence_ids = local_ids * pool_count + pool_id
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    pool_id = pmod(xxhash64("doc_id", "piece", "length"), pool_count)
    pooled = checkpointed.select(
        pool_id.alias("pool"), "length", struct("*").alias("row")
    )
    ordered = pooled.repartition("pool").sortWithinPartitions(
        "pool", desc("length"), "row.doc_id", "row.piece"
    )
    packed_chunks = ordered.mapInArrow(
        pack_partition,
        pooled.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema,
    )
    return packed_chunks.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
