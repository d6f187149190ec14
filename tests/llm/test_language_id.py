from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from linemill.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import (
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    sample_words,
    with_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet.
LANGUAGES = {
    name: ["".join(parts) for parts in product(syllables.split(), repeat=3)]
    for name, syllables in {
        "aa": "ka to mi su ne",
        "bb": "ak ot im us en",
        "cc": "жа ло ри 中 é",
    }.items()
}


def generate_multilingual_texts(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(LANGUAGES), k=count)
    texts = [
        " ".join(sample_words(rng, rng.randint(2, 30), LANGUAGES[language]))
        for language in languages
    ]
    return list(zip(range(count), texts, languages))


def extract_char_ngrams(text, order):
    padded = f"{' ' * (order - 1)}{text} "
    return [padded[start : start + order] for start in range(len(text) + 1)]


def build_reference_kneser_ney(counts):
    """Return a function mapping an n-gram to P(last character | context), using the standard Kneser-Ney recursion."""
    if "" in counts:
        return lambda ngram: 1 / 65536
    lower_order_model = build_reference_kneser_ney(
        Counter(observed[1:] for observed in counts)
    )
    counts_by_context = defaultdict(list)
    for observed, count in counts.items():
        counts_by_context[observed[:-1]].append(count)

    def probability(ngram):
        context_counts = counts_by_context[ngram[:-1]]
        lower_order_prob = lower_order_model(ngram[1:])
        return (
            (
                max(counts[ngram] - 0.75, 0)
                + 0.75 * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


@pytest.mark.parametrize("most_resident", [3000, 1 << 20], ids=["joined", "resident"])
def test_cross_entropy_matches_reference_including_rare_ngrams(spark, most_resident):
    rng = random.Random(0)
    random_text = " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(9000)
    )
    rows = [
        *generate_multilingual_texts(0, 12),
        (12, random_text, "bb"),
        (13, "ne " * 1_500_000 + "quiz", "aa"),
    ]
    counts = {language: Counter() for language in LANGUAGES}
    for _, text, language in rows:
        counts[language].update(extract_char_ngrams(text, 5))
    assert counts["aa"].total() > 4_000_000 and len(counts["bb"]) > 60_000

    identifier = fit_languages(
        create_documents_df(spark, rows, ", lang STRING"), most_resident=most_resident
    )
    assert identifier.models.resident.is_whole == (most_resident > 3000)
    texts = {
        "1. KAto,  akot жа xyz": "kato akot жа xyz",
        "Quiz!": "quiz",
        random_text[:499]: random_text[:499],
        "ne ne": "ne ne",
    }
    predictions = sorted(
        identify_languages(
            create_documents_df(spark, enumerate([*texts, *texts, None])), identifier
        ).collect()
    )
    models = {
        language: build_reference_kneser_ney(ngram_counts)
        for language, ngram_counts in counts.items()
    }
    for row, normalized_text in zip(predictions, [*texts.values()] * 2):
        cross_entropies = {
            name: -np.mean(
                [
                    math.log2(model(ngram))
                    for ngram in extract_char_ngrams(normalized_text, 5)
                ]
            )
            for name, model in models.items()
        }
        assert (row["lang_pred"], row["cross_entropy"]) == (
            min(cross_entropies, key=cross_entropies.get),
            pytest.approx(min(cross_entropies.values())),
        )
    assert predictions[-1]["lang_pred"] == "und"


def test_probabilities_sum_to_one_and_ties_break_by_language_name(spark):
    identifier = fit_languages(
        create_documents_df(
            spark, [(0, "kato kami", name) for name in "cab"], ", lang STRING"
        ),
        3,
    )
    ngrams = np.array(
        [[ord("k"), ord("a"), code_point] for code_point in range(65536)], np.uint32
    )
    assert identifier.models.resident.probabilities(ngrams).sum(
        axis=1
    ) == pytest.approx([1, 1, 1])
    predictions = identify_languages(
        create_documents_df(spark, [(1, "mika"), (2, HUGE_TEXT)]), identifier
    ).collect()
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [
        ("a", pytest.approx(1 / 3))
    ] * 2


def test_held_out_accuracy_rejection_rate_and_edge_case_rows(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (1, "kato", None),
        (1, "kato", "aa"),
        (1, "kato", "aa"),
    ]
    training_df = create_documents_df(
        spark, generate_multilingual_texts(0, 6000) + edge_case_rows, ", lang STRING"
    )
    identifier = fit_languages(
        with_conflicting_columns(training_df), rejection_rate=0.05
    )

    predictions = identify_languages(
        create_documents_df(
            spark, generate_multilingual_texts(1, 900), ", lang STRING"
        ),
        identifier,
    ).collect()
    assert all(
        row["lang_pred"] == row["lang"] and 0.9 < row["score"] <= 1
        for row in predictions
    )
    assert 0.02 < np.mean([row["rejected"] for row in predictions]) < 0.08

    texts = [
        *EDGE_CASE_TEXTS,
        "12 + ́ ²",
        "quiz why",
        "kato " * 100 + "akotim " * 30_000,
    ]
    rows = [(doc_id, text, "clash") for doc_id, text in enumerate(texts)]
    predictions = sorted(
        identify_languages(
            create_documents_df(spark, rows, ", score STRING"), identifier
        ).collect()
    )
    assert [
        row["doc_id"]
        for row in predictions
        if (row["lang_pred"], row["score"]) == ("und", 0)
    ] == [0, 1, 2, 7]
    assert (
        all(row["rejected"] for row in predictions[:-1])
        and predictions[-1]["lang_pred"] == "bb"
    )
    assert (
        identify_languages(create_documents_df(spark, []), identifier).collect() == []
    )


def test_predicts_undetermined_without_training_data(spark):
    identifier = fit_languages(create_documents_df(spark, [], ", lang STRING"))
    assert identify_languages(
        create_documents_df(spark, [(1, "a")]), identifier
    ).collect() == [(1, "a", "und", 0, None, True)]
