"""Detect benchmark contamination in training documents using spaced seeds.

A *seed* is a hash of the words that a mask selects from a span of text. Because the masks skip
different positions, a few word substitutions cannot change every seed. Documents and benchmark items
are joined on seed, and each candidate hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
)

from linemill.llm.arrays import mix64, slice_batches, to_lists
from linemill.llm.frames import (
    nest_documents,
    sparse_left_join,
    checkpoint_and_cleanup,
    text_digest,
)
from linemill.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words
from linemill.operators.joins import skew_aware_join, split_by_bloom_filter
from linemill.operators.plan_facts import get_broadcast_threshold, drop_size_estimate
from linemill.sources.workspace import checkpoint

# Padding for context positions outside a document or an item. The values differ so that padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
_HITS_PER_BATCH = 1 << 15
# Estimated size of one item seed row in a join, excluding its context array.
_SEED_BYTES = 64
_MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive aligned words have at most ``substitutions`` mismatches.

    Word comparison ignores ASCII case and punctuation. In scripts without spaces, each character is
    treated as a word. Positions past the end of a text count as mismatches. For an item shorter than the
    window, the window shrinks to the item's length and the allowed substitutions scale down proportionally.
    Items with fewer than ``exact_below`` words must match exactly. Every item with at least one word is
    checked, so an item consisting of a single common word matches many documents.

    In a mask, ``1`` marks a word included in the seed. Raises ``ValueError`` if the masks could miss an overlap.
    """

    window: int = 15
    substitutions: int = 3
    exact_below: int = 8
    masks: tuple[str, ...] = ("1011111", "11010100011", "1110001001001")

    def __post_init__(self) -> None:
        if not self.masks or any(
            mask[0] + mask[-1] != "11" or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError("masks must begin and end with 1, and fit the window")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            substitution_bits = sum(1 << position for position in positions)
            if all(mask & substitution_bits for mask in shifted_masks):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substitution_bits:0{self.window}b}"
                )

    def needed(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of matching words per window for items of the given lengths."""
        window = np.minimum(word_counts, self.window)
        is_exact = window < min(self.exact_below, self.window)
        return np.where(
            is_exact, window, window - window * self.substitutions // self.window
        )

    def solid_lengths(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the guaranteed contiguous match length for items shorter than the window, and 0 for other items."""
        return np.where(
            word_counts < self.window,
            word_counts // (word_counts - self.needed(word_counts) + 1),
            0,
        )

    @cached_property
    def context(self) -> np.ndarray:
        """Word offsets, relative to a seed's first word, that a window containing the seed can cover."""
        short_lengths = np.arange(self.window)
        lookback = max(
            self.window - min(map(len, self.masks)),
            (short_lengths - self.solid_lengths(short_lengths)).max(),
        )
        return np.arange(-lookback, self.window)

    def seeds(
        self, words: Words, solid_lengths: Iterable[int]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(solid length, mask span, seed at each word)`` for every mask used by the given solid lengths."""
        for solid_length in solid_lengths:
            for mask in ["1" * solid_length] if solid_length else self.masks:
                yield solid_length, len(mask), words.grams(
                    [offset for offset, bit in enumerate(mask) if bit == "1"]
                )

    def contexts(
        self, words: Words, seed_starts: np.ndarray, pad_value: int
    ) -> pa.Array:
        """Return a list of the surrounding word hashes for each position in ``seed_starts``."""
        text_indices = words.text_of(seed_starts)[:, None]
        positions = seed_starts[:, None] + self.context
        in_bounds = (positions >= words.bounds[text_indices]) & (
            positions < words.bounds[text_indices + 1]
        )
        hashes = np.where(
            in_bounds, words.hashes.take(positions, mode="clip"), np.uint64(pad_value)
        )
        return to_lists(
            hashes.ravel().view(np.int64),
            np.arange(len(seed_starts) + 1) * len(self.context),
        )

    def is_met(self) -> Column:
        """Return a predicate for ``context`` and ``item_context`` having ``needed`` matching words in one window."""
        width = len(self.context)
        matches = f"filter(sequence(0, {width - 1}), i -> context[i] = item_context[i])"
        extents = f"zip_with({matches}, slice({matches}, int(needed), {width}), (first, last) -> last - first)"
        return expr(f"array_min({extents}) < {self.window}")


class SeedFilter:
    """Bloom filter of benchmark seeds (at most 16 MB) that drops most non-matching seeds before the join."""

    _PROBES = 3
    _MOST_BITS = 27

    def __init__(self, seeds: DataFrame, seed_count: int):
        self._shift = 64 - min(self._MOST_BITS, (128 * seed_count + 64).bit_length())
        shift = self._shift

        def compute_bit_indices(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = np.asarray(batch["seed"]).view(np.uint64)
                for _ in range(SeedFilter._PROBES):
                    yield pa.record_batch({"bit": (hashes >> shift).view(np.int64)})
                    hashes = mix64(hashes)

        bits = seeds.select("seed").mapInArrow(compute_bit_indices, "bit BIGINT")
        bitset = bits.groupBy(expr("bit >> 6 AS word")).agg(
            expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
        )
        bitset_table = bitset.toArrow()
        self._words = np.zeros(1 << 58 - shift, np.int64)
        self._words[np.asarray(bitset_table["word"])] = bitset_table["bits"]

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the benchmark might contain."""
        candidate_indices = np.flatnonzero(self._is_set(seeds))
        hashes = seeds[candidate_indices]
        for _ in range(1, self._PROBES):
            hashes = mix64(hashes)
            is_set = self._is_set(hashes)
            candidate_indices = candidate_indices[is_set]
            hashes = hashes[is_set]
        return candidate_indices

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bits = (hashes >> self._shift).view(np.int64)
        return self._words.take(bits >> 6) >> (bits & 63) & 1 == 1


def _tokenize(texts: pa.RecordBatch) -> Words:
    return Words(texts["text"], WHITE_SPACE_AND_PUNCTUATION, split_unspaced=True)


def _item_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return all benchmark item seeds, with their context and the match count ``needed`` for an overlap."""

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 18):
            words = _tokenize(batch)
            solid_lengths = rule.solid_lengths(words.counts)
            for solid_length, span, seeds in rule.seeds(
                words, np.unique(solid_lengths)
            ):
                seed_starts = np.flatnonzero(
                    words.fits(span)
                    & np.repeat(solid_lengths == solid_length, words.counts)
                )
                item_indices = words.text_of(seed_starts)
                yield pa.record_batch(
                    {
                        "seed": seeds[seed_starts].view(np.int64),
                        "item_id": batch["item_id"].take(item_indices),
                        "needed": rule.needed(words.counts[item_indices]),
                        "solid": solid_lengths[item_indices],
                        "item_context": rule.contexts(words, seed_starts, _BEYOND_ITEM),
                    }
                )

    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text")
    schema = "seed BIGINT, item_id BIGINT, needed BIGINT, solid BIGINT, item_context ARRAY<BIGINT>"
    return items.mapInArrow(generate_seeds, schema).distinct()


def _deduplicate_texts(texts: pa.RecordBatch) -> pa.RecordBatch:
    return texts.take(
        np.unique(
            np.column_stack(texts["digest"].flatten()), axis=0, return_index=True
        )[1]
    )


def _document_seeds(
    documents: DataFrame,
    rule: OverlapRule,
    solid_lengths: list[int],
    seed_filter: SeedFilter,
) -> DataFrame:
    """Return the document seeds that pass the Bloom filter, with their context and character offsets."""

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_texts, slice_batches(batches)):
            words = _tokenize(batch)
            for _, span, seeds in rule.seeds(words, solid_lengths):
                candidate_indices = seed_filter.passing(seeds)
                candidate_indices = candidate_indices[
                    words.fits(span)[candidate_indices]
                ]
                for offset in range(0, len(candidate_indices), _HITS_PER_BATCH):
                    seed_starts = candidate_indices[offset : offset + _HITS_PER_BATCH]
                    text_indices = words.text_of(seed_starts)
                    seed_bounds = np.stack(
                        [words.starts[seed_starts], words.ends[seed_starts + span - 1]]
                    )
                    start, end = words.characters_before(text_indices, seed_bounds)
                    yield pa.record_batch(
                        {
                            "seed": seeds[seed_starts].view(np.int64),
                            "digest": batch["digest"].take(text_indices),
                            "start": start,
                            "end": end,
                            "context": rule.contexts(
                                words, seed_starts, _BEYOND_DOCUMENT
                            ),
                        }
                    )

    texts = documents.select(text_digest(), "text")
    template = texts.selectExpr(
        "0L AS seed",
        "digest",
        "0L AS start",
        "0L AS end",
        "array(bigint(NULL)) AS context",
    )
    return texts.mapInArrow(generate_seeds, template.schema)


def _verified_hits(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``digest``, ``item_id``, ``start`` and ``end`` for each seed hit in an overlap. May contain duplicates.

    Benchmark seeds totaling up to 32 MB are broadcast, unless the session disables broadcast joins. Otherwise,
    a skew-aware shuffle join spreads seeds shared by many texts or items across tasks.
    """
    item_seeds = checkpoint(_item_seeds(benchmark, rule))
    seed_count, solid_lengths = item_seeds.selectExpr(
        "count(*)", "collect_set(solid)"
    ).first()
    document_seeds = _document_seeds(
        documents, rule, solid_lengths, SeedFilter(item_seeds, seed_count)
    )
    # Seeds are far larger than Spark estimates from the source texts, so don't let it choose the join strategy.
    seed_bytes = seed_count * (_SEED_BYTES + 8 * len(rule.context))
    if (
        seed_bytes <= _MAX_BROADCAST_BYTES
        and get_broadcast_threshold(documents.sparkSession) >= 0
    ):
        hits = document_seeds.join(broadcast(item_seeds), "seed")
    else:
        join_inputs = drop_size_estimate(
            checkpoint_and_cleanup(document_seeds)
        ), drop_size_estimate(item_seeds)
        hits = skew_aware_join(*join_inputs, ["seed"], right_repeats=True)
    return hits.filter(rule.is_met()).select("digest", "item_id", "start", "end")


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the spans where documents overlap benchmark items: ``doc_id``, ``item_id``, ``start`` and ``end``.

    Each span merges the matching seeds of an overlap. Offsets are zero-based code point positions, with
    ``end`` exclusive. Duplicate input rows do not produce duplicate spans.
    """
    pair_keys = ["digest", "item_id"]
    window_spec = Window.partitionBy(*pair_keys).orderBy("start", "end")
    starts_new_span = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = checkpoint_and_cleanup(
        _verified_hits(documents, benchmark, rule)
        .distinct()
        .withColumn("begins", starts_new_span)
        .withColumn("span", count_if("begins").over(window_spec))
        .groupBy(*pair_keys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    candidate_docs = split_by_bloom_filter(
        documents.select("doc_id", text_digest()), spans, ["digest"]
    )[0].distinct()
    return candidate_docs.join(spans, "digest").select(
        "doc_id", "item_id", "start", "end"
    )


def _with_item_ids(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the nested documents with an ``item_ids`` column, which is null for uncontaminated documents."""
    matches = (
        _verified_hits(documents, benchmark, rule)
        .select("digest", "item_id")
        .distinct()
    )
    item_ids_by_digest = matches.groupBy("digest").agg(
        array_sort(collect_list("item_id")).alias("item_ids")
    )
    return sparse_left_join(
        nest_documents(documents), checkpoint(item_ids_by_digest), ["digest"]
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add or replace the ``contaminated`` flag and the sorted ``item_ids`` that each document overlaps.

    ``documents`` must have ``doc_id`` and ``text``, and ``benchmark`` must have ``item_id`` and ``text``.
    Matching depends only on the text: each input row produces one output row, including duplicates and rows
    with a null ``doc_id``. Null and empty texts never match, and an empty benchmark flags nothing. An item
    with a null ID still flags a document but is omitted from ``item_ids``. Texts are searched in full, and
    empty input produces empty output.

    The corpus is scanned without a shuffle. Only seeds that pass the benchmark's Bloom filter, and
    then the potentially contaminated documents, are joined.
    """
    flagged_row = (
        col("row")
        .withField("contaminated", col("item_ids").isNotNull())
        .withField("item_ids", coalesce("item_ids", array()))
    )
    return (
        _with_item_ids(documents, benchmark, rule)
        .select(flagged_row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    return (
        _with_item_ids(documents, benchmark, rule)
        .filter("item_ids IS NULL")
        .select("row.*")
    )
