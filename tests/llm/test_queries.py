"""Validate each named corpus query on the standard tables against SQL or Python references, or held-out labels."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linemill.llm import queries
from tests.expected import assert_tables_equal
from tests.llm.corpus import run_reference_sql, split_words
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import read_tokenizer_definition
from tests.llm.test_passage_dedup import deduplicate_passages_brute_force
from tests.model import read_table_rows


@pytest.fixture(scope="module")
def documents(medium_tables):
    return {row["doc_id"]: row for row in read_table_rows(medium_tables, "documents")}


@pytest.fixture
def per_document(spark, medium_tables, documents):
    """Return a helper that runs a query, checks it has one row per document, and pairs each row with its text."""

    def run_query(query):
        rows = sorted(query(spark, medium_tables).collect())
        assert [row["doc_id"] for row in rows] == sorted(documents)
        return [(row, documents[row["doc_id"]]["text"]) for row in rows]

    return run_query


def assign_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


def test_near_duplicate_groups(spark, medium_tables):
    actual = queries.near_duplicate_groups(spark, medium_tables).toArrow()
    assert_tables_equal(
        actual, run_reference_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, medium_tables)
    )


def test_hash_tree_shards(per_document):
    slots_by_shard = defaultdict(list)
    for row, text in per_document(queries.hash_tree_shards):
        assert row[1:4] == (len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        assert row["grown_shard"] in (row["shard"], 16)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert sorted(slots_by_shard) == list(range(16)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_deduplicated_lines(per_document):
    rows = per_document(queries.deduplicated_lines)
    before = Counter(line for _, text in rows for line in text.split("\n") if line)
    after = Counter(line for row, _ in rows for line in row["text"].split("\n") if line)
    assert (
        set(after.values()) == {1}
        and set(after) <= set(before)
        and len(after) > 0.95 * len(before)
    )
    assert (
        sum(row["lines_removed"] for row, _ in rows) == before.total() - after.total()
    )


def test_language_model_scores(per_document):
    rows = per_document(queries.language_model_scores)
    counts = Counter(
        token
        for row, text in rows
        if assign_fold(row, 7) != 2
        for token in [*split_words(text), None]
    )
    total = counts.total()
    for row, text in rows:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert row[1:5] == (
            assign_fold(row, 7) == 2,
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-11)
    assert (
        np.mean(
            [row["score"] > row["base_score"] for row, _ in rows if row["held_out"]]
        )
        > 0.9
    )


def test_packed_sequences(spark, medium_tables, documents):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    sequence_lengths = Counter()
    doc_lengths = Counter()
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for doc_id, row in documents.items()
    }
    for row in sorted(
        queries.packed_sequences(spark, medium_tables).collect(),
        key=lambda row: row["offset"],
    ):
        chunk = np.array(
            token_ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]], "<u4"
        )
        assert (row["ids_crc32"], row["offset"]) == (
            zlib.crc32(chunk),
            sequence_lengths[row["sequence_id"]],
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
        doc_lengths[row["doc_id"]] += row["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= sequence_lengths.total() / 2048 + 3
    )


def test_benchmark_leaks(per_document, medium_tables):
    items = {
        row["item_id"]: " ".join(split_words(row["text"]))
        for row in read_table_rows(medium_tables, "benchmark")
    }
    rows = per_document(queries.benchmark_leaks)
    normalized_texts = (" ".join(split_words(text)) for _, text in rows)
    exact_matches = [
        {item_id for item_id, item in items.items() if item in text}
        for text in normalized_texts
    ]
    assert all(
        item_ids <= set(row["item_ids"])
        for (row, _), item_ids in zip(rows, exact_matches)
    )
    assert (
        0
        < sum(row["contaminated"] for row, _ in rows)
        <= 1.5 * sum(map(bool, exact_matches))
    )


def test_toxicity_scores(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(sf_dir, "labels")}
    rows = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        (row["held_out"], row["predicted"])
        == (assign_fold(row, 3) == 1, row["score"] >= 0.7)
        for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row["predicted"]
                for row in rows
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.01 and recall > 0.8


def test_predicted_languages(per_document, documents):
    rows = [row for row, _ in per_document(queries.predicted_languages)]
    assert all(
        row["held_out"] == (assign_fold(row, 4) == 2) and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == documents[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_nearest_vectors(spark, medium_tables):
    rows = sorted(
        read_table_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(queries.nearest_vectors(spark, medium_tables).collect(), vectors)
        >= 0.9
    )


def test_repeated_passages(per_document):
    rows = per_document(queries.repeated_passages)
    for (row, text), (removed_ranges, retained_bytes) in zip(
        rows, deduplicate_passages_brute_force([text for _, text in rows], 400)
    ):
        size = len(text.encode())
        assert row[1:] == (
            size,
            size - len(retained_bytes),
            len(removed_ranges),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


def test_source_divergence(spark, medium_tables):
    actual = queries.source_divergence(spark, medium_tables).toArrow()
    assert_tables_equal(
        actual, run_reference_sql(queries.SOURCE_DIVERGENCE_SQL, medium_tables)
    )
