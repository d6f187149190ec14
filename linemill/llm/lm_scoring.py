"""Document scoring with a neural language model trained on the whole corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. A configurable number of the most
frequent tokens get dedicated symbols in the :mod:`~linemill.llm.log_bilinear` model. All other tokens share one
symbol per *shape*, a hash bucket of the first and last two bytes, and split its probability in proportion to
their counts plus one. Each shape reserves one pseudocount for unseen tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from linemill.arguments import require_positive
from linemill.llm.arrays import (
    from_blobs,
    mix64,
    reduce_rows,
    slice_batches,
    to_blobs,
    to_lists,
)
from linemill.llm.frames import checkpoint_and_cleanup
from linemill.llm.log_bilinear import (
    LogBilinear,
    build_contexts,
    initial_state,
    padded_vocab_size,
)
from linemill.llm.words import Words, read_bytes

_SHAPE_COUNT = 1024
_END_SYMBOL = 0
# The corpus is hashed into eight buckets; each training round uses one of these bucket ranges, in order.
_TRAINING_ROUNDS = range(0, 1), range(1, 8)
_TRAINING_BUCKETS = 8
# States are averaged as fixed-point integers at this resolution, so the result is independent of summation order.
_STATE_UNIT = 2.0**-16


class Tokens(NamedTuple):
    """Dictionary-encoded texts: a ragged array of token ids, plus the hash and shape of each distinct token."""

    numbers: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words(texts)
        token_ids, hashes = pd.factorize(words.hashes.view(np.int64))
        example_indices = np.empty(len(hashes), np.int64)
        example_indices[token_ids] = np.arange(len(token_ids))
        starts = words.starts[example_indices]
        ends = words.ends[example_indices]
        affix_lengths = np.minimum(ends - starts, 2)
        shapes = (
            mix64(
                read_bytes(words.data, starts, affix_lengths) << 16
                | read_bytes(words.data, ends - affix_lengths, affix_lengths)
            )
            % _SHAPE_COUNT
        )
        return cls(
            np.insert(token_ids, words.bounds[1:], len(hashes)),
            words.bounds + np.arange(len(words.bounds)),
            np.append(hashes, _END_SYMBOL),
            np.append(shapes, 0).astype(np.int32),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary sent to every task: the ``frequent`` tokens and the ``masses`` of all symbols.

    The last entry of ``counts`` and ``symbols`` is a sentinel for rare tokens.
    """

    frequent: pd.Index
    counts: np.ndarray
    symbols: np.ndarray
    shape_symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, frequent_tokens: pa.Table, shape_masses: np.ndarray, own_vectors: int
    ) -> Vocabulary:
        frequent_tokens = frequent_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        counts = np.asarray(frequent_tokens["count"])
        shapes = np.asarray(frequent_tokens["shape"])
        num_dedicated = min(len(frequent_tokens), own_vectors)
        # Unused padding symbols get negligible mass.
        masses = np.full(padded_vocab_size(_SHAPE_COUNT + num_dedicated), 1e-9)
        masses[:_SHAPE_COUNT] = (
            shape_masses
            + 1
            - np.bincount(
                shapes[:num_dedicated], counts[:num_dedicated] + 1, _SHAPE_COUNT
            )
        )
        masses[_SHAPE_COUNT : _SHAPE_COUNT + num_dedicated] = counts[:num_dedicated] + 1
        order = np.argsort(-masses, kind="stable")
        ranks = np.argsort(order).astype(np.min_scalar_type(-2 * len(masses)))
        symbols = np.full(len(frequent_tokens) + 1, -1, ranks.dtype)
        symbols[:num_dedicated] = ranks[_SHAPE_COUNT : _SHAPE_COUNT + num_dedicated]
        token_index = pd.Index(np.asarray(frequent_tokens["token"]))
        return cls(
            token_index,
            np.append(counts, 0),
            symbols,
            ranks[:_SHAPE_COUNT],
            masses[order],
        )

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and training count, using a count of 0 for rare tokens."""
        rows = self.frequent.get_indexer(tokens.hashes)
        symbols = np.where(
            self.symbols[rows] < 0,
            self.shape_symbols[tokens.shapes],
            self.symbols[rows],
        )
        return symbols[tokens.numbers], self.counts[rows][tokens.numbers]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a checkpointed table of each ``token`` and its ``count``, and grows with the corpus."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    state: np.ndarray

    @property
    def coverage(self) -> float:
        """The fraction of training tokens that have a dedicated embedding."""
        return self.vocabulary.counts[self.vocabulary.symbols >= 0].sum() / max(
            1, self.train_tokens
        )


def fit_language_model(
    documents: DataFrame,
    own_vectors: int = 15_360,
    shard_tokens: int = 2_000_000,
    most_broadcast: int = 1 << 21,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train a language model on all of them.

    Null text is treated as empty, and duplicate rows are counted separately. Empty input produces a model with
    no known tokens.

    Up to ``own_vectors`` of the most frequent tokens get dedicated embeddings. Every task holds the full model, at
    about 140 bytes per such token. :attr:`LanguageModel.coverage` reports the fraction of the corpus they cover.

    Texts are hash-partitioned into shards of about ``shard_tokens`` tokens. Each shard trains a model replica, and
    the replicas are averaged twice: after an eighth of the corpus, and after the remainder. The result is independent
    of input partitioning. Counts are sent to every task for tokens with a relative frequency of at least
    ``1 / most_broadcast``.
    """
    require_positive(
        own_vectors=own_vectors,
        shard_tokens=shard_tokens,
        most_broadcast=most_broadcast,
    )
    partial_counts = documents.select("text").mapInArrow(
        _count_tokens, "token BIGINT, shape INT, count BIGINT"
    )
    counts = checkpoint_and_cleanup(
        partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))
    )
    shape_stats = (
        counts.groupBy("shape")
        .agg(F.sum("count").alias("all"), count("*").alias("distinct"))
        .toArrow()
    )
    occurrences, distinct_counts = (
        np.bincount(shape_stats["shape"], shape_stats[name], _SHAPE_COUNT)
        for name in ("all", "distinct")
    )
    total_tokens = int(occurrences.sum())
    frequent_tokens = counts.where(
        col("count") >= total_tokens / most_broadcast
    ).toArrow()
    if len(frequent_tokens) < min(own_vectors, distinct_counts.sum()):
        frequent_tokens = (
            counts.orderBy(desc("count"), "token")
            .limit(min(own_vectors, int(distinct_counts.sum())))
            .toArrow()
        )
    vocabulary = Vocabulary.of(
        frequent_tokens, occurrences + distinct_counts, own_vectors
    )

    state = initial_state(len(vocabulary.masses), seed)
    hashed_texts = documents.select("text", xxhash64("doc_id", "text").alias("draw"))
    for buckets in _TRAINING_ROUNDS:
        texts = hashed_texts.where(pmod("draw", _TRAINING_BUCKETS).isin(*buckets))
        num_shards = max(
            1, math.ceil(total_tokens * len(buckets) / _TRAINING_BUCKETS / shard_tokens)
        )
        state = _train_and_average(texts, num_shards, vocabulary, state, seed)
    return LanguageModel(
        counts, total_tokens, int(distinct_counts.sum()), vocabulary, state
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = [
            pa.table(
                {
                    "token": tokens.hashes,
                    "shape": tokens.shapes,
                    "count": np.bincount(tokens.numbers),
                }
            )
            for tokens in (Tokens.of(chunk["text"]) for chunk in slice_batches([batch]))
        ]
        batch_counts = (
            pa.concat_tables(partial_counts)
            .group_by(["token", "shape"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from batch_counts.rename_columns({"count_sum": "count"}).to_batches()


def _train_and_average(
    texts: DataFrame,
    num_shards: int,
    vocabulary: Vocabulary,
    state: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Train one model replica per shard, starting from ``state``, and return their averaged state."""
    masses = vocabulary.masses
    symbol_dtype = vocabulary.symbols.dtype

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens.of(batch["text"])
            symbols = to_blobs(vocabulary.look_up(tokens)[0], tokens.bounds)
            yield pa.record_batch({"draw": batch["draw"], "symbols": symbols})

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, bounds = from_blobs(shard.sort_by("draw")["symbols"], symbol_dtype)
        model = LogBilinear(masses, state)
        model.train(
            build_contexts(symbols, bounds),
            symbols,
            np.random.default_rng([seed, shard["shard"][0].as_py()]),
        )
        quantized_state = np.rint(model.state.ravel() / _STATE_UNIT).astype(np.int64)
        return pa.table({"units": to_lists(quantized_state, [0, len(quantized_state)])})

    encoded = texts.mapInArrow(encode_batches, "draw BIGINT, symbols BINARY")
    sharded = encoded.selectExpr(
        "*", f"int(pmod(draw >> 8, {num_shards})) AS shard"
    ).repartitionById(num_shards, "shard")
    states = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "units ARRAY<BIGINT>")
        .select(posexplode("units"))
    )
    means = (
        states.groupBy("pos")
        .agg((F.sum("col") / count("*")).alias("units"))
        .toArrow()
        .sort_by("pos")
    )
    return (
        (np.asarray(means["units"], np.float32) * _STATE_UNIT).reshape(state.shape)
        if len(means)
        else state
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the equivalent for a unigram
    model with add-one smoothing. ``n_known`` counts the tokens seen in training. Null text is treated as empty,
    i.e. a single end token. Rows with a null or duplicate ``doc_id`` are scored separately, and other columns are
    dropped. Empty input produces empty output. Texts are never truncated, and scoring one takes tens of times its
    size in memory.

    Texts are not shuffled. Only their rare tokens are shuffled, for the join with the token counts.
    """
    vocabulary, state = model.vocabulary, model.state

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(vocabulary.masses, state)
        log_masses = np.log(vocabulary.masses)
        for batch in slice_batches(batches):
            tokens = Tokens.of(batch["text"])
            symbols, counts = vocabulary.look_up(tokens)
            log_probs_per_count = (
                network.log_probabilities(
                    build_contexts(symbols, tokens.bounds), symbols
                )
                - log_masses[symbols]
            )
            rare_indices = np.flatnonzero(counts == 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.bounds),
                    "per_count": reduce_rows(
                        np.add, log_probs_per_count, tokens.bounds
                    ),
                    "of_counts": reduce_rows(np.add, np.log1p(counts), tokens.bounds),
                    "rare": to_lists(
                        tokens.hashes[tokens.numbers[rare_indices]],
                        np.searchsorted(rare_indices, tokens.bounds),
                    ),
                }
            )

    schema = "doc_id BIGINT, n_tokens BIGINT, per_count DOUBLE, of_counts DOUBLE, rare ARRAY<BIGINT>"
    scored = documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        score_batches, schema
    )
    scored = checkpoint_and_cleanup(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = scored.select("row", explode("rare").alias("token")).join(
        model.counts.hint("merge"), "token"
    )
    rare_token_stats = rare_tokens.groupBy("row").agg(
        count("*").alias("known"), F.sum(log1p("count")).alias("of_rare")
    )
    log_counts_expr = "(of_counts + coalesce(of_rare, 0))"
    return (
        scored.withColumn("rare", size("rare"))
        .join(rare_token_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - rare + coalesce(known, 0) AS n_known",
            f"{model.train_tokens}L AS train_tokens",
            f"{log_counts_expr} / ln(10) - n_tokens * log10({model.train_tokens + model.distinct_tokens + 1}) AS base_score",
            f"({log_counts_expr} + per_count) / ln(10) AS score",
        )
    )
