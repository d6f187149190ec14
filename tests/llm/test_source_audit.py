from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from linemill.llm import source_audit
from linemill.llm.iceberg import frequent_term_counts
from linemill.llm.source_audit import SourceAudit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    sample_words,
    with_conflicting_columns,
    split_words,
)
from tests.model import create_df, rows_shuffled, collect_tuples


def create_documents_df(spark, rows):
    return create_df(spark, rows, "text STRING, lang STRING, source STRING").coalesce(3)


def compute_reference_audit(rows, top):
    """Compute pairwise divergences and overrepresented terms from dense per-source term frequencies."""
    doc_frequencies = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    divergences = []
    top_terms = []
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", " ".join(split_words(text))
        )
        doc_frequencies[lang or ""].update(set(terms))
        term_counts[lang or ""][source or ""].update(terms)

    def compute_smoothed_frequencies(counts, vocabulary):
        total = sum(counts[term] for term in vocabulary) + len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_by_score(lang, source, scores):
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [
            (lang, source, *item, rank) for rank, item in enumerate(sorted_items, 1)
        ]

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, doc_count in doc_frequencies[lang].items() if doc_count >= 3
        ]
        frequencies_by_source = {
            source: compute_smoothed_frequencies(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        baseline = compute_smoothed_frequencies(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        for source, p in frequencies_by_source.items():
            other_sources = {
                other: q
                for other, q in frequencies_by_source.items()
                if other != source
            }
            chi_squared = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in other_sources.items()
            }
            overrepresented = [
                term
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > baseline[term]
            ]
            divergences += rank_by_score(lang, source, chi_squared)
            top_terms += rank_by_score(
                lang,
                source,
                {
                    term: (p[term] - baseline[term]) ** 2 // baseline[term]
                    for term in overrepresented
                },
            )[:top]
    return sorted(divergences), sorted(top_terms)


def test_matches_reference_on_skewed_and_edge_case_rows_regardless_of_tile_size(
    spark, no_broadcast
):
    rng = random.Random(0)
    vocabulary = [
        *VOCABULARY,
        *("Pré" * 20)[:40:3],
        *(("Abcdé" * 9)[:size] for size in range(1, 40)),
    ]
    rows = [
        (
            "-".join(sample_words(rng, rng.randrange(40), vocabulary)),
            rng.choice("xy"),
            rng.choice("aaaabcdéf"),
        )
        for _ in range(300)
    ]
    rows += [
        (text, None, source) for text in EDGE_CASE_TEXTS for source in (None, "", "s")
    ]
    rows += [
        ("rare words", "bare", "a"),
        (None, "bare", "b"),
        ("12", "x", "silent"),
        *[("a b", "lone", "a")] * 3,
    ]
    rows.append(("tail end " * 500_000 + VOCABULARY[0], "x", "long"))
    audit = SourceAudit(
        with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
            "*", "1 AS term", "2 AS count"
        )
    )
    expected_divergences, expected_terms = compute_reference_audit(rows, top=30)
    assert sorted(collect_tuples(audit.marked_terms(top=30))) == expected_terms
    assert sorted(collect_tuples(audit.divergences())) == expected_divergences
    assert (
        sorted(collect_tuples(audit.divergences(tile_terms=100, tile_sources=2)))
        == expected_divergences
    )


def test_handles_empty_input(spark):
    audit = SourceAudit(create_documents_df(spark, []))
    assert (
        collect_tuples(audit.divergences())
        == collect_tuples(audit.marked_terms())
        == []
    )


def test_prunes_terms_with_rare_prefixes_before_shuffle(spark):
    rng = random.Random(0)
    rows = [
        ("Often " + "".join(rng.choices("abcdefghijklmnopqrst", k=100)), "x", "a")
        for _ in range(500)
    ]
    with rows_shuffled(spark) as shuffle_row_counts:
        assert collect_tuples(
            frequent_term_counts(create_documents_df(spark, rows))
        ) == [("x", "often", [("a", 500)])]
    assert sum(shuffle_row_counts) < len(rows) + 50


@pytest.mark.parametrize(
    "count", [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15]
)
def test_term_frequency_is_exact_without_overflow(spark, count):
    counts_df = spark.range(1).selectExpr(
        f"{count}L AS count", f"{3 * count + 1}L AS total", "7L AS n_terms"
    )
    (frequency,) = counts_df.selectExpr(
        source_audit._term_frequency_sql("count", "total")
    ).first()
    assert frequency == 1 + 10**9 * (count + 1) // (3 * count + 8)
