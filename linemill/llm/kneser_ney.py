"""Interpolated Kneser-Ney character n-gram models for multiple languages (Chen and Goodman, 1998).

Text is normalized to lowercase letters and their combining marks. Any run of other characters becomes one space.

N-grams are never pruned. The models are stored as a table of *entries*. The most frequent, up to a limit, are
*resident*: every task holds them in memory as sorted hash arrays. Any other n-grams are looked up by a join.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    lit,
    log2,
    struct,
)

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_blobs,
    concat_ranges,
    reduce_rows,
    lengths_to_row_indices,
    slice_batches,
    to_lists,
)
from linemill.llm.frames import (
    sparse_left_join,
    spread_join,
    checkpoint_and_cleanup,
    text_digest,
    apply_text_udf,
)

SLICE_BYTES = 2 << 20

_DISCOUNT = 0.75
# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16
_SPACE = ord(" ")


class CharacterGrams:
    """The n-grams of length ``order`` ending at each character in a batch of texts.

    Attributes:
        distinct: the code points of the distinct n-grams, one row each.
        numbers, bounds: each text's n-grams as row indices into ``distinct``. A text without letters has none.
    """

    def __init__(self, texts: pa.Array, order: int):
        codes, self.bounds = _normalize_code_points(texts)
        codes = np.insert(codes, np.repeat(self.bounds, order), _SPACE)
        windows = sliding_window_view(codes, order)
        positions = concat_ranges(
            self.bounds[:-1] + order * np.arange(len(texts)) + 1, np.diff(self.bounds)
        )
        self.numbers, hashes = pd.factorize(
            _hash_rows(windows)[positions], size_hint=1 << 16
        )
        example_positions = np.empty(len(hashes), np.int64)
        example_positions[self.numbers] = positions
        self.distinct = windows[example_positions]

    def strings(self) -> pa.Array:
        """Return the ``distinct`` n-grams as strings."""
        return pa.array(
            self.distinct.view(f"U{self.distinct.shape[1]}").ravel(), pa.string()
        )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points as a ragged array. Every word is followed by a space."""
    strings = [f"{text or ''} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    bounds = lengths_to_bounds(np.fromiter(map(len, strings), np.int64))
    translation_table = np.full(codes.max(initial=0) + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(translation_table), bool)
    for code in np.flatnonzero(np.bincount(codes)):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            translation_table[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    keep_mask = np.repeat(
        reduce_rows(np.logical_or, is_letter.take(codes), bounds), np.diff(bounds)
    )
    codes = translation_table.take(codes)
    keep_mask &= (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
    return codes[keep_mask], bounds - np.searchsorted(
        np.flatnonzero(~keep_mask), bounds
    )


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    hashes = np.full(len(codes), GOLDEN_GAMMA)
    for column in codes.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in ``text``, grouped by all other columns. Pre-aggregates map-side."""
    group_cols = [name for name in texts.columns if name != "text"]

    def count_group(group: pa.RecordBatch) -> pa.Table:
        partial_counts = []
        for chunk in slice_batches([group], SLICE_BYTES):
            grams = CharacterGrams(chunk["text"], order)
            partial_counts.append(
                pa.table({"gram": grams.strings(), "count": np.bincount(grams.numbers)})
            )
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        keys = {name: pa.repeat(group[name][0], len(sums)) for name in group_cols}
        return pa.table({**keys, "gram": sums["gram"], "count": sums["count_sum"]})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in (
                batch.select(group_cols)
                .to_pandas()
                .groupby(group_cols)
                .indices.values()
            ):
                yield from count_group(batch.take(row_indices)).to_batches()

    schema = texts.selectExpr(*group_cols, "'' AS gram", "0L AS count").schema
    return (
        texts.mapInArrow(count_partition, schema)
        .groupBy(*group_cols, "gram")
        .agg(F.sum("count").alias("count"))
    )


class SortedLookupTable(NamedTuple):
    """A lookup table of numeric values keyed by sorted hashes."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedLookupTable:
        """Sort by key and append a maximum-value sentinel that keeps every binary search in bounds."""
        sort_indices = np.argsort(keys)
        return cls(
            np.append(keys[sort_indices], ~np.uint64(0)),
            np.append(values[sort_indices], 0),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        positions = np.searchsorted(self.keys, keys)
        return np.where(self.keys[positions] == keys, self.values[positions], 0)


@dataclass(frozen=True)
class ResidentModels:
    """Per-language tables of each resident n-gram's discounted probability and each context's total discounted mass.

    A string is resident in all languages or in none. If it is resident, so are its suffixes and their contexts.
    """

    languages: tuple[str, ...]
    order: int
    grams: tuple[SortedLookupTable, ...]
    contexts: tuple[SortedLookupTable, ...]
    is_whole: bool

    @classmethod
    def of(
        cls, entries: pa.Table, languages: Sequence[str], order: int, is_whole: bool
    ) -> ResidentModels:
        codes = np.frombuffer(
            from_blobs(entries["string"])[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = np.asarray(pc.utf8_length(entries["string"]))
        keys = np.empty(len(entries), np.uint64)
        for length in range(order + 1):
            starts = lengths_to_bounds(lengths)[:-1][lengths == length]
            keys[lengths == length] = _hash_rows(
                codes[starts[:, None] + np.arange(length)]
            )
        masks = [
            np.asarray(pc.equal(entries["lang"], language)) for language in languages
        ]
        grams, contexts = (
            tuple(
                SortedLookupTable.of(keys[mask], np.asarray(entries[name])[mask])
                for mask in masks
            )
            for name in ("own", "given_away")
        )
        return cls(tuple(languages), order, grams, contexts, is_whole)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's number of ``characters`` and the per-language ``bits`` of the n-grams scored in memory."""
        grams = CharacterGrams(texts, self.order)
        bits = -np.log2(self.probabilities(grams.distinct)) * self._are_settled(grams)
        totals = np.column_stack(
            [
                reduce_rows(np.add, lang_bits[grams.numbers], grams.bounds)
                for lang_bits in bits
            ]
        )
        bits_per_text = to_lists(
            totals.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return pa.record_batch(
            {"characters": np.diff(grams.bounds), "bits": bits_per_text}
        ).to_struct_array()

    def unsettled(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, every ``gram`` that cannot be scored in memory and its ``count``."""
        grams = CharacterGrams(texts, self.order)
        pairs = lengths_to_row_indices(np.diff(grams.bounds)) << 32 | grams.numbers
        pairs, counts = np.unique(
            pairs[~self._are_settled(grams)[grams.numbers]], return_counts=True
        )
        gram_counts = pa.record_batch(
            {"gram": grams.strings().take(pairs & 0xFFFFFFFF), "count": counts}
        )
        return to_lists(
            gram_counts.to_struct_array(),
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        )

    def _are_settled(self, grams: CharacterGrams) -> np.ndarray:
        if self.is_whole:
            return np.ones(len(grams.distinct), bool)
        keys = _hash_rows(grams.distinct)
        return np.logical_or.reduce([table.get(keys) > 0 for table in self.grams])

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context, with shape (language, gram)."""
        if not grams.shape[1]:
            return np.full((len(self.languages), len(grams)), 1 / _ALPHABET_SIZE)
        keys, first_indices, key_ids = np.unique(
            _hash_rows(grams), return_index=True, return_inverse=True
        )
        contexts, context_ids = np.unique(
            _hash_rows(grams[first_indices, :-1]), return_inverse=True
        )
        discounted_probs = np.stack([table.get(keys) for table in self.grams])
        context_mass = np.stack([table.get(contexts) for table in self.contexts])[
            :, context_ids
        ]
        return (
            discounted_probs
            + (1 - context_mass) * self.probabilities(grams[first_indices, 1:])
        )[:, key_ids]


@dataclass(frozen=True)
class CharacterModels:
    """The full table of model entries, keyed by ``lang`` and ``string``, and its resident subset.

    ``own`` is the string's discounted probability as an n-gram. ``given_away`` is its total discounted mass as a
    context, i.e. one minus its backoff weight.
    """

    entries: DataFrame
    resident: ResidentModels

    @classmethod
    def estimate(
        cls, counts: DataFrame, order: int, max_resident: int
    ) -> CharacterModels:
        """Fit from the ``count`` of each ``gram`` in each ``lang``, collecting at most ``max_resident`` entries."""
        suffixes = counts.selectExpr("*", f"explode(sequence(1, {order})) AS length")
        by_suffix = suffixes.groupBy(
            "lang", "length", expr("right(gram, length) AS suffix")
        ).agg(
            F.sum("count").alias("count"),
            expr("size(collect_set(left(right(gram, length + 1), 1))) AS continued"),
        )
        adjusted_count = expr(f"IF(length = {order}, count, continued)")
        context_window = Window.partitionBy("lang", expr("left(suffix, length - 1)"))
        estimates = by_suffix.select(
            "*",
            (
                (adjusted_count - _DISCOUNT)
                / F.sum(adjusted_count).over(context_window)
            ).alias("own"),
            (
                1
                - _DISCOUNT
                * count("*").over(context_window)
                / F.sum(adjusted_count).over(context_window)
            ).alias("given_away"),
            F.sum("count").over(context_window).alias("context_count"),
        )
        stack_expr = "stack(2, suffix, own, 0D, count, left(suffix, length - 1), 0D, given_away, context_count)"
        stacked = estimates.selectExpr(
            "lang", f"{stack_expr} AS (string, own, given_away, count)"
        )
        merged = stacked.groupBy("lang", "string").agg(
            *(F.max(name).alias(name) for name in stacked.columns[2:])
        )
        entries = checkpoint_and_cleanup(
            merged.selectExpr(
                "*", "int(4 * log2(max(count) OVER (PARTITION BY string))) AS tier"
            )
        )

        tier_sizes = entries.groupBy("lang", "tier").count().toArrow()
        cumulative_sizes = np.cumsum(
            np.bincount(tier_sizes["tier"], tier_sizes["count"])[::-1]
        )
        min_tier = int((cumulative_sizes > max_resident).sum())
        languages = sorted(tier_sizes["lang"].unique().to_pylist())
        frequent = entries.where(col("tier") >= min_tier)
        return cls(
            entries,
            ResidentModels.of(
                frequent.toArrow(), languages, order, is_whole=min_tier == 0
            ),
        )

    def with_entropies(self, documents: DataFrame) -> DataFrame:
        """Return each ``row`` with the number of ``characters`` in its ``text`` and its per-language ``entropies``.

        Entropies are per character. Only rows with a non-resident n-gram are shuffled; none if all entries are resident.
        """
        measured = apply_text_udf(
            self.resident.measure,
            "STRUCT<characters: BIGINT, bits: ARRAY<DOUBLE>>",
            SLICE_BYTES,
        )
        scored = documents.select(
            struct("*").alias("row"), text_digest(), measured.alias("measured")
        )
        bits_expr = "measured.bits"
        if not self.resident.is_whole:
            scored = sparse_left_join(
                scored, self._unsettled_bits(documents), ["digest"]
            )
            bits_expr = f"nvl(zip_with({bits_expr}, more_bits, (some, more) -> some + more), {bits_expr})"
        entropies_expr = f"transform({bits_expr}, bits -> bits / greatest(measured.characters, 1)) AS entropies"
        return scored.selectExpr("row", "measured.characters", entropies_expr)

    def _unsettled_bits(self, documents: DataFrame) -> DataFrame:
        """Return ``more_bits``, the per-language bits of the non-resident n-grams, for each text ``digest``."""
        order = self.resident.order
        languages = self.resident.languages
        nonresident_grams = apply_text_udf(
            self.resident.unsettled,
            "ARRAY<STRUCT<gram: STRING, count: BIGINT>>",
            SLICE_BYTES,
        )
        gram_counts = checkpoint_and_cleanup(
            documents.select(text_digest(), inline_outer(nonresident_grams))
            .where("gram IS NOT NULL")
            .distinct()
        )

        suffix = "right(gram, step DIV 2 + 1)"
        steps = (
            gram_counts.select("gram")
            .distinct()
            .selectExpr("gram", f"explode(sequence(0, {2 * order - 1})) AS step")
        )
        lookup_keys = checkpoint_and_cleanup(
            steps.selectExpr(
                "*", f"IF(step % 2 = 0, {suffix}, left({suffix}, step DIV 2)) AS string"
            )
        )
        map_entry = "struct(struct(lang, step), IF(step % 2 = 0, own, given_away))"
        gram_values = spread_join(
            lookup_keys, self.entries, ["string"], "left"
        ).groupBy("gram")
        gram_values = gram_values.agg(
            expr(f"map_from_entries(collect_list({map_entry})) AS values")
        )

        def compute_bits(lang: Column) -> Column:
            probability = lit(1 / _ALPHABET_SIZE)
            for gram_step, context_step in batched(range(2 * order), 2):
                probability = (
                    _lookup_value(lang, gram_step)
                    + (1 - _lookup_value(lang, context_step)) * probability
                )
            return -log2(probability)

        bits_cols = [f"bits_{i}" for i in range(len(languages))]
        gram_bits = gram_values.select(
            "gram", *map(compute_bits, map(lit, languages))
        ).toDF("gram", *bits_cols)
        total_bits = array(
            *(F.sum(col("count") * col(name)) for name in bits_cols)
        ).alias("more_bits")
        return checkpoint_and_cleanup(
            spread_join(gram_counts, checkpoint_and_cleanup(gram_bits), ["gram"])
            .groupBy("digest")
            .agg(total_bits)
        )


def _lookup_value(lang: Column, step: int) -> Column:
    return coalesce(
        col("values")[struct(lang.alias("lang"), lit(step).alias("step"))], lit(0.0)
    )
