"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Shingles are sorted by ascending frequency and divided into frequency classes. A shingle in the first
class is a *signature* on its own. Shingles in class ``k`` are hash-partitioned into groups, and any
``k`` from the same group form a signature, which is far more selective than its individual shingles.
This follows Wang et al., "Local Similarity Search for Unstructured Text".

The filter has no false negatives. Consider the first signature two sets share. Before its last shingle,
they share fewer than ``k`` shingles per group, so each earlier shingle that is at least the ``k``-th in
its group implies one missing from the other set. The remaining count is the signature's *reach*, an upper
bound on the overlap. A prefix is extended until this bound is too low to meet the threshold. The number of
groups is small enough that similar sets must share at least ``k`` shingles in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from linemill.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    mix64,
    concat_ranges,
    rank_within_groups,
    reduce_rows,
    lengths_to_row_indices,
    run_bounds,
    to_lists,
)
from linemill.llm.shingles import CountedShingleSets

SET_SCHEMA = (
    "size BIGINT, shingles ARRAY<BIGINT>, signatures ARRAY<BIGINT>, reaches ARRAY<INT>"
)
LINK_SCHEMA = "set_id BIGINT, other_id BIGINT, similarity DOUBLE"


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``threshold``.

    ``class_limits`` holds the maximum frequency of shingles indexed individually, in pairs, and so on.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def is_similar(self, overlap, size, other_size):
        """Check whether ``overlap`` meets the threshold for these set sizes. Accepts arrays or Spark columns."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def describe(self, sets: CountedShingleSets) -> dict[str, pa.Array]:
        """Compute the :data:`SET_SCHEMA` columns for each set.

        ``shingles`` contains only shingles that also occur in another set. All lists are empty for a set that
        shares too few shingles to be similar to any other.
        """
        sizes = np.diff(sets.bounds)
        is_shared = sets.frequencies > 1
        shared_counts = reduce_rows(
            np.add, is_shared.view(np.uint8), sets.bounds
        ).astype(np.int64)
        shared_counts[~self.is_similar(shared_counts, sizes, shared_counts)] = 0
        shared_idx = np.flatnonzero(is_shared & np.repeat(shared_counts > 0, sizes))
        shared_idx = shared_idx[
            np.lexsort(
                (sets.frequencies[shared_idx], lengths_to_row_indices(shared_counts))
            )
        ]
        shingles = sets.shingles[shared_idx]
        classes = 1 + np.searchsorted(self.class_limits, sets.frequencies[shared_idx])

        signature_batches = [(np.empty(0, np.int64),) * 3]
        for group_count, set_mask in self._layouts(sizes):
            counts = shared_counts * set_mask
            shingle_mask = np.repeat(set_mask, shared_counts)
            signature_batches += self._signatures(
                shingles[shingle_mask],
                classes[shingle_mask],
                counts,
                sizes,
                group_count,
            )
        set_idx, signatures, max_overlaps = map(np.concatenate, zip(*signature_batches))
        order = np.lexsort((-max_overlaps, signatures, set_idx))
        unique_idx = order[run_bounds(set_idx[order], signatures[order])[:-1]]
        bounds = np.searchsorted(set_idx[unique_idx], np.arange(len(sizes) + 1))
        return {
            "size": sizes,
            "shingles": to_lists(
                shingles.view(np.int64), lengths_to_bounds(shared_counts)
            ),
            "signatures": to_lists(signatures[unique_idx], bounds),
            "reaches": to_lists(max_overlaps[unique_idx].astype(np.int32), bounds),
        }

    def _layouts(self, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each per-class group count with a mask of the sets using it. Pairs match on the smaller set's count."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_unmatched_overlap = max(1, sum(range(len(self.class_limits) + 1)))

        def compute_level(size: np.ndarray) -> np.ndarray:
            min_overlap = 2 * numerator * size // (numerator + denominator)
            return np.frexp(min_overlap // (2 * max_unmatched_overlap))[1]

        min_levels = compute_level(-(-sizes * numerator // denominator))
        max_levels = compute_level(sizes)
        for level in range(min_levels.min(), max_levels.max() + 1):
            yield 1 << level >> 1, (min_levels <= level) & (level <= max_levels)

    def _signatures(
        self,
        shingles: np.ndarray,
        classes: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        group_count: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each signature's set index, hash and overlap bound. Sets too small to group use single shingles."""
        set_idx = lengths_to_row_indices(counts)
        hashes = mix64(shingles)
        extra_counts = classes - 1 if group_count else np.zeros_like(classes)
        group_count = max(group_count, 1)
        group_keys = (
            set_idx * (len(self.class_limits) + 1) + extra_counts
        ) * group_count + (hashes & group_count - 1).view(np.int64)
        order, group_starts, rank = rank_within_groups(group_keys)

        completes_signature = rank >= extra_counts
        completed_counts = lengths_to_bounds(completes_signature)
        max_overlaps = (counts + completed_counts[lengths_to_bounds(counts)[:-1]])[
            set_idx
        ] - completed_counts[:-1]
        last_idx = np.flatnonzero(
            completes_signature
            & self.is_similar(max_overlaps, sizes[set_idx], max_overlaps)
        )

        # Build each combination backwards from its last shingle, adding earlier shingles from the same group.
        first_idx, hash_sums = last_idx, hashes[last_idx]
        for added_count in range(len(self.class_limits) + 1):
            is_complete = extra_counts[last_idx] == added_count
            yield set_idx[last_idx[is_complete]], hash_sums[is_complete].view(
                np.int64
            ), max_overlaps[last_idx[is_complete]]
            choice_counts = np.where(is_complete, 0, rank[first_idx])
            first_idx = order[concat_ranges(group_starts[first_idx], choice_counts)]
            last_idx = np.repeat(last_idx, choice_counts)
            hash_sums = np.repeat(hash_sums, choice_counts) + hashes[first_idx]


class Tile:
    """Task-local inverted index from signatures to the sets produced by :meth:`PrefixScheme.describe`."""

    def __init__(self, sets: pa.Table, scheme: PrefixScheme):
        self._scheme = scheme
        sets = sets.sort_by([("component", "descending"), ("set_id", "ascending")])
        self._ids, self._sizes, self._components = (
            np.array(sets[name]) for name in ("set_id", "size", "component")
        )
        shingles, self._shingle_bounds = from_lists(sets["shingles"])
        self._shingles, unique_shingles = pd.factorize(shingles)
        self._last_holder = np.full(len(unique_shingles), -1, np.int32)
        signatures, self._signature_bounds = from_lists(sets["signatures"])
        self._reaches = from_lists(sets["reaches"])[0].astype(np.int64)
        order, self._first, self._rank = rank_within_groups(signatures)
        self._indexed_sets, self._indexed_reaches = (
            lengths_to_row_indices(np.diff(self._signature_bounds))[order],
            self._reaches[order],
        )

    def all_links(self) -> pa.Table:
        """Return all pairs of similar sets."""
        return self._table(
            [
                self._verified(probe, self._candidates(probe))
                for probe in range(len(self._ids))
            ]
        )

    def spanning_links(self) -> pa.Table:
        """Return links forming a spanning forest over the components, skipping pairs that are already connected."""
        links, components = [], self._components.copy()
        for probe in range(len(components)):
            if (components[:probe] == components[probe]).all():
                continue
            candidates = self._candidates(probe)
            for batch in _one_per_component(candidates, components), candidates:
                _, matches, similarities = self._verified(
                    probe, batch[components[batch] != components[probe]]
                )
                matched_components, first_idx = np.unique(
                    components[matches], return_index=True
                )
                links.append((probe, matches[first_idx], similarities[first_idx]))
                components[np.isin(components, matched_components)] = components[probe]
        return self._table(links)

    def _candidates(self, probe: int) -> np.ndarray:
        """Return earlier sets that share a signature with ``probe`` and whose overlap bound meets the threshold."""
        probe_slice = slice(*self._signature_bounds[probe : probe + 2])
        postings = concat_ranges(self._first[probe_slice], self._rank[probe_slice])
        max_overlaps = np.minimum(
            np.repeat(self._reaches[probe_slice], self._rank[probe_slice]),
            self._indexed_reaches[postings],
        )
        max_overlap_by_set = np.full(probe, -1)
        np.maximum.at(max_overlap_by_set, self._indexed_sets[postings], max_overlaps)
        return np.flatnonzero(
            self._scheme.is_similar(
                max_overlap_by_set, self._sizes[probe], self._sizes[:probe]
            )
        )

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return ``probe``, the candidates that meet the threshold, and their exact Jaccard similarities."""
        bounds = self._shingle_bounds
        self._last_holder[self._shingles[bounds[probe] : bounds[probe + 1]]] = probe
        counts = bounds[candidates + 1] - bounds[candidates]
        is_common = (
            self._last_holder[self._shingles[concat_ranges(bounds[candidates], counts)]]
            == probe
        )
        overlaps = np.diff(lengths_to_bounds(is_common)[lengths_to_bounds(counts)])
        sizes = self._sizes[probe], self._sizes[candidates]
        is_similar = self._scheme.is_similar(overlaps, *sizes)
        return (
            probe,
            candidates[is_similar],
            (overlaps / (sum(sizes) - overlaps))[is_similar],
        )

    def _table(self, links: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
        probes, matches, similarities = zip(
            (0, np.empty(0, np.int64), np.empty(0)), *links
        )
        return pa.table(
            {
                "set_id": self._ids[np.repeat(probes, list(map(len, matches)))],
                "other_id": self._ids[np.concatenate(matches)],
                "similarity": np.concatenate(similarities),
            }
        )


def _one_per_component(set_idx: np.ndarray, components: np.ndarray) -> np.ndarray:
    return set_idx[np.unique(components[set_idx], return_index=True)[1]]
