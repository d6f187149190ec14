from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from linemill.llm.hilbert import hilbert_keys
from linemill.llm.neighbours import HilbertIndex
from tests.llm.corpus import with_conflicting_columns


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<FLOAT>")


def compute_recall(neighbours, vectors):
    """Return recall@5 over every 50th vector, asserting that scores are exact and in descending order."""
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    hits = []
    for query_id in range(0, len(vectors), 50):
        similarities, rows = unit_vectors @ unit_vectors[query_id], sorted(
            row for row in neighbours if row["query_id"] == query_id
        )
        similarities[query_id], ids = -2, [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert [row["score"] for row in rows] == pytest.approx(
            sorted(similarities[ids], reverse=True), abs=1e-12
        )
        hits.append(np.isin(np.argsort(-similarities)[:5], ids))
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells.T, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and set(
        np.abs(np.diff(path, axis=0)).sum(axis=1)
    ) == {1}


@pytest.mark.parametrize(
    ("spanned", "widest", "share"), [(4, 25, 0.05), (48, 300, 0.8)]
)
def test_recall_against_brute_force(spark, spanned, widest, share):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(5000, spanned)) @ rng.normal(size=(spanned, 48))
    ).astype(np.float32)
    index = HilbertIndex(
        create_embeddings_df(spark, enumerate(vectors.tolist())), sample_rows=500
    )
    window = index.window_for(col("vec_id") % 50 == 1)
    assert window < widest
    assert (
        compute_recall(
            index.nearest(col("vec_id") % 50 == 0, window).collect(), vectors
        )
        >= 0.9
    )
    assert index.comparisons(col("vec_id") % 50 == 0, window) < share * len(vectors)


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    result_df = HilbertIndex(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    ).nearest(col("vec_id").isin(3, 2997))
    assert [row["vec_id"] for row in sorted(result_df.collect())] == [
        0,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [-3e38, 0.0]),
        *[(12, [0.0, 1e-40])] * 2,
    ]
    result_df = HilbertIndex(
        with_conflicting_columns(create_embeddings_df(spark, rows))
    ).nearest(col("vec_id") != 11)
    assert sorted(result_df.collect()) == [
        (10, 1, 12, 0),
        (10, 2, 11, -1),
        (12, 1, 10, 0),
        (12, 2, 11, 0),
    ]


def test_only_compares_vectors_of_same_dimension(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [0.0, 2.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    result_df = HilbertIndex(create_embeddings_df(spark, rows)).nearest(
        col("vec_id").isin(0, 2, 5)
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 0), (2, 1, 3, 0), (2, 2, 4, -1)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    result_df = HilbertIndex(create_embeddings_df(spark, rows)).nearest(
        col("vec_id") == 0
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []
