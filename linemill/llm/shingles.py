"""Compute word shingles and their document frequencies across a corpus.

Texts are hash-partitioned into *blocks*. Each block sends one partial count per shingle (its *reports*)
to the *bucket* that owns the shingle. The bucket sums the counts and returns the totals (its *answers*)
for shingles that occur more than once. Even a shingle found in a third of the corpus therefore adds
only one entry per block to its bucket, and nothing is broadcast.

Partial counts are packed into one row per block and bucket. With very many blocks, each row would hold a single
shingle, so counts and totals are instead routed through intermediate aggregators (*relays*). With N blocks and
N buckets, each relay handles about sqrt(N) of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from linemill.llm.arrays import (
    lengths_to_bounds,
    from_blobs,
    concat_ranges,
    reduce_rows,
    run_bounds,
    text_slices,
    to_blobs,
)
from linemill.llm.words import Words, hash_with_positions
from linemill.session import get_shuffle_partitions

SET_ID_BITS = 56

_BLOCK_BYTES = 8 << 20
_MIN_TASK_BYTES = 1 << 18
_ROW_BITS = 25
_MOST_DIRECT_BLOCKS = 1024
_COUNTS_SCHEMA = "block INT, bucket INT, tags BINARY, counts BINARY"


class CountedShingleSets(NamedTuple):
    """Sorted shingle hashes for a batch of texts as a ragged array, with each shingle's document frequency."""

    shingles: np.ndarray
    bounds: np.ndarray
    frequencies: np.ndarray


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles. A shorter text forms one shingle."""
    words = Words(texts)
    hashes = words.grams(range(width))
    is_shingle = words.fits(width)
    is_short = (words.counts > 0) & (words.counts < width)
    starts = words.bounds[:-1][is_short]
    counts = words.counts[is_short]
    positional_hashes = hash_with_positions(
        words.hashes[concat_ranges(starts, counts)], concat_ranges(0, counts)
    )
    hashes[starts], is_shingle[starts] = (
        reduce_rows(np.add, positional_hashes, lengths_to_bounds(counts)),
        True,
    )

    shingles = hashes[is_shingle]
    bounds = lengths_to_bounds(np.maximum(words.counts - width + 1, is_short))
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[bounds] = False
    return shingles[~is_duplicate[:-1]], bounds - np.searchsorted(
        np.flatnonzero(is_duplicate), bounds
    )


def map_counted_shingle_sets(
    df: DataFrame,
    text_bytes: int,
    width: int,
    map_fn: Callable[[CountedShingleSets], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, a unique ``set_id``, and the columns from ``map_fn``.

    ``df`` must have ``digest`` and ``text`` columns, and ``text_bytes`` is its size. Shingles are counted
    by 32-bit hash tag within their bucket. The few whose tags collide share a count, so a frequency
    may be overestimated, but it is never underestimated and is consistent across texts.
    """
    num_tasks = max(
        1, min(get_shuffle_partitions(df.sparkSession), text_bytes // _MIN_TASK_BYTES)
    )
    num_blocks = num_tasks * max(1, -(-text_bytes // (num_tasks * _BLOCK_BYTES)))
    fan = 1 if num_blocks <= _MOST_DIRECT_BLOCKS else math.isqrt(num_blocks) + 1
    counter = _BlockShingleCounter(width, num_blocks, fan)

    def map_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            pa.record_batch(id_cols | map_fn(sets))
            for id_cols, sets in counter.counted_sets(block, answers)
        )

    def partition_and_group(input_df: DataFrame, key: str):
        return input_df.repartitionById(num_tasks, key).groupBy(key)

    blocks = partition_and_group(
        df.withColumn("block", pmod(F.hash("digest"), counter.buckets)), "block"
    )
    reports = blocks.applyInArrow(lambda block: counter.report(block), _COUNTS_SCHEMA)
    if fan == 1:
        answers = partition_and_group(reports, "bucket").applyInArrow(
            _aggregate_bucket_counts, _COUNTS_SCHEMA
        )
    else:
        relays = partition_and_group(
            reports.selectExpr("*", f"int(block DIV {fan} * {fan} + bucket) AS relay"),
            "relay",
        )
        merged_df = relays.applyInArrow(
            lambda partial_counts: counter.relay_reports(partial_counts), _COUNTS_SCHEMA
        )
        totals = partition_and_group(merged_df, "bucket").applyInArrow(
            _aggregate_bucket_counts, _COUNTS_SCHEMA
        )
        totals = partition_and_group(
            totals.selectExpr("*", f"int(block * {fan} + bucket DIV {fan}) AS relay"),
            "relay",
        )
        answers = relays.cogroup(totals).applyInArrow(
            _route_totals_to_blocks, _COUNTS_SCHEMA
        )
    result_schema = f"digest STRUCT<high: BIGINT NOT NULL, low: BIGINT NOT NULL>, set_id BIGINT, {schema}"
    return blocks.cogroup(partition_and_group(answers, "block")).applyInArrow(
        map_block, result_schema
    )


class _BlockShingleCounter(NamedTuple):
    """Block-side shingle counting. When ``fan`` exceeds 1, each row covers that many buckets and stores full keys."""

    width: int
    buckets: int
    fan: int

    def report(self, block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                self._keys(compute_shingle_sets(batch["text"], self.width)[0])
                for _, batch in _iter_distinct_texts(block)
            ]
        )
        keys.sort()
        runs = run_bounds(keys)
        return _pack_bucket_counts(
            block["block"][0].as_py(), keys[runs[:-1]], np.diff(runs), self.fan
        )

    def relay_reports(self, reports: pa.Table) -> pa.Table:
        """Merge the partial counts from a relay's blocks as if they came from one large block."""
        keys, key_indices = np.unique(
            from_blobs(reports["tags"], np.uint64)[0], return_inverse=True
        )
        counts = np.bincount(key_indices, from_blobs(reports["counts"], np.uint32)[0])
        return _pack_bucket_counts(
            reports["block"][0].as_py() // self.fan, keys, counts, fan=1
        )

    def counted_sets(
        self, block: pa.Table, answers: pa.Table
    ) -> Iterator[tuple[dict, CountedShingleSets]]:
        repeated_keys = pd.Index(
            _unpack_keys(answers)
            if self.fan == 1
            else from_blobs(answers["tags"], np.uint64)[0]
        )
        # A shingle missing from the totals gets index -1, which selects the appended frequency of 1.
        frequencies = np.append(from_blobs(answers["counts"], np.int64)[0], 1)
        for row_indices, batch in _iter_distinct_texts(block):
            shingles, bounds = compute_shingle_sets(batch["text"], self.width)
            set_ids = block["block"][0].as_py() << _ROW_BITS | row_indices
            sets = CountedShingleSets(
                shingles,
                bounds,
                frequencies[repeated_keys.get_indexer(self._keys(shingles))],
            )
            yield {"digest": batch["digest"].combine_chunks(), "set_id": set_ids}, sets

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Build keys with the bucket in the high 32 bits and the tag in the low 32 bits."""
        return (
            shingles >> 32
        ) * self.buckets & 0xFFFFFFFF00000000 | shingles & 0xFFFFFFFF


def _pack_bucket_counts(
    block_id: int, keys: np.ndarray, counts: np.ndarray, fan: int
) -> pa.Table:
    """Pack ascending keys and their counts into one row per ``fan`` buckets."""
    buckets = (keys >> 32) // fan
    bounds = run_bounds(buckets)
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, block_id, np.int32),
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "tags": to_blobs(keys.astype(np.uint32) if fan == 1 else keys, bounds),
            "counts": to_blobs(counts.astype(np.uint32), bounds),
        }
    )


def _unpack_keys(answers: pa.Table) -> np.ndarray:
    tags, bounds = from_blobs(answers["tags"], np.uint32)
    return (
        np.repeat(np.asarray(answers["bucket"], np.uint64) << 32, np.diff(bounds))
        | tags
    )


def _iter_distinct_texts(block: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield a block's distinct texts in batches, with row indices that are stable across task retries."""
    digests = np.stack(block["digest"].flatten(), axis=1)
    deduplicated = block.take(np.unique(digests, axis=0, return_index=True)[1])
    for row_slice in text_slices(deduplicated["text"]):
        yield np.arange(row_slice.start, row_slice.stop), deduplicated[row_slice]


def _aggregate_bucket_counts(reports: pa.Table) -> pa.Table:
    """Replace a bucket's partial counts with totals, keeping only shingles that occur more than once."""
    tags, bounds = from_blobs(reports["tags"], np.uint32)
    tag_indices = pd.factorize(tags)[0]
    totals = np.bincount(
        tag_indices, from_blobs(reports["counts"], np.uint32)[0]
    ).astype(np.int64)[tag_indices]
    return _filter_repeated_shingles(reports, tags, bounds, totals)


def _route_totals_to_blocks(reports: pa.Table, answers: pa.Table) -> pa.Table:
    """Route the totals received by a relay back to the blocks that sent it partial counts."""
    keys, bounds = from_blobs(reports["tags"], np.uint64)
    totals = np.append(from_blobs(answers["counts"], np.int64)[0], 1)
    return _filter_repeated_shingles(
        reports, keys, bounds, totals[pd.Index(_unpack_keys(answers)).get_indexer(keys)]
    )


def _filter_repeated_shingles(
    reports: pa.Table, tags: np.ndarray, bounds: np.ndarray, totals: np.ndarray
) -> pa.Table:
    repeated_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated_indices, bounds)
    answers = {
        "tags": to_blobs(tags[repeated_indices], bounds),
        "counts": to_blobs(totals[repeated_indices], bounds),
    }
    return pa.table(
        {"block": reports["block"], "bucket": reports["bucket"], **answers}
    ).filter(np.diff(bounds) > 0)
