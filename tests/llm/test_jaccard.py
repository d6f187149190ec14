from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm.arrays import to_lists
from linemill.llm.components import connected_components
from linemill.llm.frames import text_digest
from linemill.llm.jaccard import JaccardJoin
from linemill.llm.prefixes import PrefixScheme, Tile
from linemill.llm.shingles import (
    CountedShingleSets,
    map_counted_shingle_sets,
    compute_shingle_sets,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sample_words,
    with_conflicting_columns,
    split_words,
)
from tests.test_failures import inject_first_attempt_failure


def extract_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(texts, threshold=Fraction(3, 4), width=5):
    shingle_sets = [extract_shingles(text, width) for text in texts]
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def label_connected_components(node_count, edges):
    labels = list(range(node_count))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def generate_near_duplicate_texts(seed, cluster_count, largest=12):
    """Generate near-duplicate clusters of varying sizes. Some accumulate edits, and many texts share a passage."""
    rng = random.Random(seed)
    shared_passage, texts = sample_words(rng, 30), []
    for cluster_id in range(cluster_count):
        words = sample_words(
            rng, rng.choice([1, 4, 5, 8, 13, 30, 60, 150]) if cluster_id else 90
        )
        accumulate_edits = cluster_id % 3 == 1
        for _ in range(rng.randint(1, 12) if cluster_id else largest):
            variant = apply_random_edits(rng, words, rng.randint(0, 3))
            texts.append(" ".join(variant + shared_passage * (rng.random() < 0.4)))
            words = variant if accumulate_edits else words
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("class_limits", [(), (3,), (2, 6), (0, 0), (1, 3, 8)])
@pytest.mark.parametrize(
    ("threshold", "width"), [("3/4", 5), ("1/2", 2), ("9/10", 1), ("1", 3)]
)
def test_signatures_find_all_similar_pairs(class_limits, threshold, width):
    texts = generate_near_duplicate_texts(len(class_limits), 25)
    scheme = PrefixScheme(Fraction(threshold), class_limits)
    shingles, bounds = compute_shingle_sets(pa.array(texts), width)
    _, inverse_indices, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_columns = scheme.describe(
        CountedShingleSets(shingles, bounds, counts[inverse_indices])
    )
    tile = Tile(
        pa.table(
            {**set_columns, "set_id": range(len(texts)), "component": range(len(texts))}
        ),
        scheme,
    )

    def to_pairs(edges):
        return {
            tuple(sorted((edge["set_id"], edge["other_id"])))
            for edge in edges.to_pylist()
        }

    expected = find_similar_pairs(texts, scheme.threshold, width)
    assert to_pairs(tile.all_links()) == expected != set()
    assert label_connected_components(
        len(texts), to_pairs(tile.spanning_links())
    ) == label_connected_components(len(texts), expected)


def test_groups_and_links_match_brute_force_with_skewed_cluster_sizes(
    spark, no_broadcast
):
    texts = generate_near_duplicate_texts(1, 50, largest=160)
    join = JaccardJoin(
        create_documents_df(spark, enumerate(texts)),
        class_limits=(3, 40),
        slice_sets=16,
    )
    pairs = find_similar_pairs(texts)
    labels = label_connected_components(len(texts), pairs)
    assert sorted(join.groups().collect()) == [
        (
            doc_id,
            len(extract_shingles(text)),
            labels[doc_id],
            labels.count(labels[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]
    canonical_ids = [texts.index(text) for text in texts]
    assert sorted(join.membership().collect()) == list(enumerate(canonical_ids))
    canonical_pairs = sorted(pair for pair in pairs if set(pair) <= set(canonical_ids))
    assert sorted(row[:2] for row in join.links().collect()) == canonical_pairs


def test_handles_edge_case_rows_and_threshold_boundary_with_task_retries(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (11, ""),
        (12, "ONE"),
        (12, "ONE"),
        (None, " one"),
        (None, "alone"),
    ]
    rows += [
        (20, "a b c d e f g"),
        (21, "a b c d e f g h"),
        (22, "a b c d e f"),
        *[(30, "x" * 70_000)] * 3,
    ]
    join = JaccardJoin(
        with_conflicting_columns(
            inject_first_attempt_failure(create_documents_df(spark, rows))
        )
    )
    canonical_ids = {"ONE": 3, " one": 3, "a b c d e f g h": 20, "x" * 70_000: 5}
    assert Counter(row[:3] for row in join.groups().collect()) == Counter(
        (doc_id, len(extract_shingles(text)), canonical_ids.get(text, doc_id))
        for doc_id, text in rows
    )
    assert Counter(map(tuple, join.deduplicated().collect())) == Counter(
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in rows
        if canonical_ids.get(text, doc_id) == doc_id
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_or_null_only_input(spark, rows):
    assert JaccardJoin(create_documents_df(spark, rows)).groups().collect() == [
        (1, 0, 1, 1)
    ] * len(rows)


def test_connected_components_of_long_chains_and_large_star_graph(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((node, node + 1) for node in range(300, 500))]
    edges += [(999, node) for node in range(600, 999)]
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), links_per_task=50
    )
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(1000, edges))
        if node != root
    ]
    assert sorted(actual.collect()) == expected


def test_compares_multi_megabyte_texts_without_truncation(spark):
    texts = [
        HUGE_TEXT,
        HUGE_TEXT[len(HUGE_TEXT) // 5 :],
        HUGE_TEXT[: len(HUGE_TEXT) * 7 // 10],
    ]
    actual = sorted(
        JaccardJoin(create_documents_df(spark, enumerate(texts))).groups().collect()
    )
    assert [row[1:3] for row in actual] == [
        (len(text.split()) - 4, group) for text, group in zip(texts, [0, 0, 2])
    ]


@pytest.mark.parametrize("most_direct", [1, 1000], ids=["relayed", "direct"])
def test_computes_global_document_frequency_for_each_shingle(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr("linemill.llm.shingles._MOST_DIRECT_BLOCKS", most_direct)
    rng = random.Random(0)
    texts = sorted(
        {" ".join(sample_words(rng, rng.randrange(60), "abcde")) for _ in range(150)}
    )
    doc_frequencies = Counter(
        shingle for text in texts for shingle in extract_shingles(text)
    )

    def extract_frequencies(shingle_sets):
        return {"counts": to_lists(shingle_sets.frequencies, shingle_sets.bounds)}

    hashed_texts = create_documents_df(spark, enumerate(texts)).select(
        text_digest(), "text"
    )
    actual = map_counted_shingle_sets(
        hashed_texts, 200 << 20, 5, extract_frequencies, "counts ARRAY<BIGINT>"
    ).collect()
    expected = [
        sorted(doc_frequencies[shingle] for shingle in extract_shingles(text))
        for text in texts
    ]
    assert sorted(sorted(row["counts"]) for row in actual) == sorted(expected)
