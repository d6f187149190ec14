from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm import gru
from linemill.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from linemill.llm.window_classifier import TokenizedTexts, WindowClassifier
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    sample_words,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, toxic INT")


def generate_labelled_texts(seed, count):
    """Return texts and labels. Every fifth text contains synthetic insults: a fixed stem with a random suffix."""
    rng, texts = random.Random(seed), []
    for index in range(count):
        words = sample_words(rng, rng.randint(5, 200))
        for _ in range(rng.randint(1, 3) * (index % 5 == 0)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["zorgh", "Vlyxx"]) + sample_words(rng, 1)[0] + "!",
            )
        texts.append(" ".join(words))
    return texts, [int(index % 5 == 0) for index in range(count)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in gru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs, mask)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        baseline = gru.forward(weights, inputs, mask)[0]
        perturbation = rng.normal(size=values.shape) * 1e-7
        values += perturbation
        delta = (gru.forward(weights, inputs, mask)[0] - baseline) @ d_logits
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    word_counts = [0, 1, 32, 33, 56, 57, 500]
    tokenized = TokenizedTexts.of(
        pa.array(
            [" ".join(f"w{count}x{i}" for i in range(count)) for count in word_counts]
        )
    )
    windows, bounds = tokenized.windows()
    assert np.diff(bounds).tolist() == [0, 1, 1, 2, 2, 3, 21]
    assert [
        len(set(word_ids[word_ids >= 0]))
        for word_ids in np.split(windows, bounds[1:-1])
    ] == word_counts


def compute_reference_score(model, text):
    """Return the maximum window score for a text, computed one word at a time."""
    weights = model.weights
    words = text.replace("!", "").split()
    scores = []

    def embed_word(word):
        word_vector, *ngram_vectors = model.vectors[
            model.known.get_indexer(TokenizedTexts.of(pa.array([word])).features)
        ]
        return np.concatenate(
            [word_vector, sum(ngram_vectors, np.zeros_like(word_vector))]
        )

    def iter_hidden_states(inputs, direction):
        state = np.zeros(weights["recurrent"].shape[2])
        for embedding in inputs:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    for start in range(0, max(1, len(words) - 8), 24):
        inputs = list(map(embed_word, words[start : start + 32]))
        outputs = np.hstack(
            [
                list(iter_hidden_states(inputs, 0)),
                list(iter_hidden_states(inputs[::-1], 1))[::-1],
            ]
        )
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        scores.append(
            1 / (1 + np.exp(-pooled @ weights["output"] - weights["output_bias"][0]))
        )
    return max(scores)


def test_scores_match_reference_and_depend_on_embeddings_and_weights():
    texts, labels = generate_labelled_texts(0, 200)
    model = WindowClassifier.fit(pa.array(texts), np.array(labels))
    held_out = generate_labelled_texts(1, 11)[0]
    scores = model.scores(pa.array(held_out))
    assert scores == pytest.approx(
        [compute_reference_score(model, text) for text in held_out], rel=1e-3
    )
    untrained_weights = gru.initial_weights(
        *model.weights["input"].shape[2:], 10, np.random.default_rng(0)
    )
    for ablated_model in (
        replace(model, vectors=0 * model.vectors),
        replace(model, weights=untrained_weights),
    ):
        assert (
            np.ptp(ablated_model.scores(pa.array(held_out)))
            < 0.1
            < 0.9
            < np.ptp(scores)
        )


def test_held_out_accuracy_and_edge_cases(spark):
    texts, labels = generate_labelled_texts(0, 400)
    documents_df = create_documents_df(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, "x"), (0, texts[0])]
    )
    labels_df = create_labels_df(
        spark,
        [*enumerate(labels + [1, 1, 1, None, 7, 0, 0]), (None, 1), (0, 1), (999, 1)],
    )
    model = fit_toxicity(
        with_conflicting_columns(documents_df), with_conflicting_columns(labels_df)
    )
    refitted_model = fit_toxicity(documents_df.repartition(5), labels_df)
    assert np.array_equal(
        model.classifier.weights["output"], refitted_model.classifier.weights["output"]
    )

    texts, labels = generate_labelled_texts(1, 300)
    texts += [
        " ".join([HUGE_TEXT, *sample_words(random.Random(0), 50_000), "zorghunseen"]),
        *EDGE_CASE_TEXTS,
    ]
    labels += [1] + [0] * len(EDGE_CASE_TEXTS)
    held_out_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    scores = [
        row["toxicity"] for row in sorted(score_toxicity(held_out_df, model).collect())
    ]
    assert [int(score >= THRESHOLD) for score in scores] == labels
    assert scores[301:304] == [0, 0, 0] and max(scores) <= 1
    non_toxic_rows = [
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in enumerate(texts)
        if not labels[doc_id]
    ]
    assert sorted(drop_toxic(held_out_df, model).collect()) == non_toxic_rows
    assert drop_toxic(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 0.5)])
def test_rejects_nothing_unless_trained_on_both_classes(spark, labels, score):
    documents_df = create_documents_df(spark, [(1, "some words")])
    assert (
        score_toxicity(
            documents_df, fit_toxicity(documents_df, create_labels_df(spark, labels))
        ).first()["toxicity"]
        == score
    )
