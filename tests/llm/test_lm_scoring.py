from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm.lm_scoring import Tokens, fit_language_model, score_documents
from linemill.llm.log_bilinear import (
    BOS_SYMBOL,
    LogBilinear,
    build_contexts,
    initial_state,
)
from tests.llm.corpus import (
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

SYMBOLS = 4096


def generate_markov_texts(seed, count):
    """Generate texts from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    walks = (
        np.cumsum([rng.randrange(40), *rng.choices([1, 2, 3], k=80)])
        for _ in range(count)
    )
    return [" ".join(VOCABULARY[position % 40] for position in walk) for walk in walks]


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    state = rng.normal(0, 0.3, initial_state(SYMBOLS, 0).shape).astype(np.float32)
    model = LogBilinear(rng.random(SYMBOLS), state)
    log_probs = model.log_probabilities(
        np.tile([5, 4000, BOS_SYMBOL], (SYMBOLS, 1)), np.arange(SYMBOLS)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    bos = BOS_SYMBOL
    expected = [[bos] * 3, [bos] * 3, [2, bos, bos], [3, 2, bos], [4, 3, 2]]
    assert (
        build_contexts(np.array([1, 2, 3, 4, 5]), np.array([0, 1, 5])).tolist()
        == expected
    )


@pytest.mark.parametrize("most_broadcast", [1, 500, 1 << 21])
def test_counts_are_exact_regardless_of_broadcast_limit(spark, most_broadcast):
    train_rows = [
        *enumerate(generate_markov_texts(0, 50) + EDGE_CASE_TEXTS),
        (None, "One ONE"),
        (3, "one"),
    ]
    rows = [*train_rows, (99, "unseen one words")]
    fit_options = {"own_vectors": most_broadcast, "most_broadcast": most_broadcast}
    model = fit_language_model(
        with_conflicting_columns(create_documents_df(spark, train_rows)), **fit_options
    )
    scored_rows = score_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )

    def build_expected_row(doc_id, text):
        frequencies = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        return (
            doc_id,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            round(base_score, 5),
        )

    assert Counter(
        (*row[:4], round(row["base_score"], 5)) for row in scored_rows
    ) == Counter(build_expected_row(*row) for row in rows)
    assert all(-math.inf < row["score"] < 0 for row in scored_rows)


def test_averaged_models_learn_word_order_regardless_of_partitioning(spark):
    train_df = create_documents_df(spark, enumerate(generate_markov_texts(0, 1500)))
    model = fit_language_model(train_df, shard_tokens=30_000)
    assert np.array_equal(
        model.state,
        fit_language_model(train_df.repartition(5), shard_tokens=30_000).state,
    )

    texts = generate_markov_texts(1, 20)
    texts += [" ".join(reversed(text.split())) for text in texts]
    scored_rows = sorted(
        score_documents(create_documents_df(spark, enumerate(texts)), model).collect()
    )
    perplexities = [10 ** (-row["score"] / row["n_tokens"]) for row in scored_rows]
    assert 3 < np.mean(perplexities[:20]) < 4 and min(perplexities[20:]) > 40


def compute_reference_score(model, counts, text):
    """Compute a text's log10 probability token by token, using the full class and within-class softmaxes."""
    masses = model.vocabulary.masses
    num_classes = math.isqrt(len(model.vocabulary.masses))
    split_indices = np.cumsum([len(masses) + 1, 48, len(masses)])
    context_vectors, projection, target_vectors, class_vectors = np.split(
        model.state[:, :-1].astype(np.float64), split_indices
    )
    score, context = 0, [BOS_SYMBOL] * 3
    for token, symbol in zip(
        [*split_words(text), None],
        model.vocabulary.look_up(Tokens.of(pa.array([text])))[0],
    ):
        predicted = np.append((context_vectors[context].ravel() @ projection)[:-1], 1)
        class_scores = masses.reshape(num_classes, num_classes).sum(axis=1) * np.exp(
            class_vectors @ predicted
        )
        member_scores = (masses * np.exp(target_vectors @ predicted)).reshape(
            num_classes, num_classes
        )[symbol // num_classes]
        symbol_prob = (
            class_scores[symbol // num_classes]
            / class_scores.sum()
            * member_scores[symbol % num_classes]
            / member_scores.sum()
        )
        score = score + math.log10(symbol_prob * (counts[token] + 1) / masses[symbol])
        context = [symbol, *context[:2]]
    return score


@pytest.mark.parametrize("own_vectors", [20, 10**9])
def test_scores_and_vocabulary_coverage_match_reference(spark, own_vectors):
    texts = [*generate_markov_texts(0, 200), HUGE_TEXT[:300_000]]
    counts = Counter(token for text in texts for token in [*split_words(text), None])
    model = fit_language_model(
        create_documents_df(spark, enumerate(texts)), own_vectors
    )
    assert (
        model.coverage
        == sum(count for _, count in counts.most_common(own_vectors)) / counts.total()
    )

    eval_texts = [*generate_markov_texts(1, 2), "", "never seen words", HUGE_TEXT[:200]]
    scored_rows = sorted(
        score_documents(
            create_documents_df(spark, enumerate([*eval_texts, HUGE_TEXT])), model
        ).collect()
    )
    assert [row["score"] for row in scored_rows[:-1]] == pytest.approx(
        [compute_reference_score(model, counts, t) for t in eval_texts], 1e-5
    )
    assert (
        scored_rows[-1]["n_tokens"] == 480_001 and scored_rows[-1]["score"] > -math.inf
    )


def test_handles_empty_input(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    assert score_documents(create_documents_df(spark, [(1, "a b")]), model).first()[
        :5
    ] == (1, 3, 0, 0, 0)
