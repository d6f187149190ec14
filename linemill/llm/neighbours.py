"""Approximate nearest-neighbour search by cosine similarity, using shifted space-filling curves.

Each vector has a position on each of several Hilbert curves. A query's *candidates* are the vectors within a
*window* of its own position on any curve. Only keys and ids are sorted per curve. The vectors are stored once,
in *blocks* partitioned by position on the first curve. Each query is routed to the blocks containing its candidates,
where candidates from all curves are deduplicated and reranked by exact cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    mode,
    row_number,
    size,
    struct,
    xxhash64,
)

from linemill.arguments import require_positive
from linemill.llm.arrays import (
    from_lists,
    split_batches_by_key,
    concat_ranges,
    run_bounds,
    to_blobs,
)
from linemill.llm.frames import spread_join, checkpoint_and_cleanup
from linemill.llm.hilbert import Curves
from linemill.operators.positions import SortedRows
from linemill.session import MAX_PARTITIONS

_BLOCK_SIZE = 4096
# Curves are sorted by dimension first, so adding the dimension keeps different dimensions in separate blocks.
_BLOCK_ID_EXPR = f"(positions[0] DIV {_BLOCK_SIZE} + size(embedding))"
_IS_VALID_EMBEDDING = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
"""


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].reshape(len(lists), -1)


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, pa.Table | pa.RecordBatch]:
    lengths = np.asarray(pc.list_value_length(rows["embedding"]))
    return {
        length: rows.filter(lengths == length) for length in np.unique(lengths).tolist()
    }


def _pad_or_fold(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or fold vectors to ``dim`` dimensions so they can all share one set of projections."""
    return (
        np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % dim)])
        .reshape(len(vectors), -1, dim)
        .sum(axis=1)
    )


def _top_k_pairs(
    probes: pa.Table, points: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return probe indices, point indices and cosine similarities for each probe's exact ``k`` nearest points."""
    probe_vectors = _units(probes["embedding"])
    point_vectors = _units(points["embedding"])
    probe_idx, point_idx = np.nonzero(
        _top_k_candidate_mask(probe_vectors @ point_vectors.T, k)
    )
    # Matrix product rounding depends on row position. Recompute so a pair gets the same score in every block.
    scores = (probe_vectors[probe_idx] * point_vectors[point_idx]).sum(axis=1)
    ids, bounds = from_lists(points["ids"])
    order = np.lexsort((ids[bounds[point_idx]], -scores, probe_idx))
    top_k = order[concat_ranges(0, np.diff(run_bounds(probe_idx))) < k]
    return probe_idx[top_k], point_idx[top_k], scores[top_k]


def _top_k_candidate_mask(approx_scores: np.ndarray, k: int) -> np.ndarray:
    kth = max(0, approx_scores.shape[-1] - k)
    return approx_scores >= np.partition(approx_scores, kth)[..., kth, None] - 1e-9


class _Block:
    """In-memory index of one block's points, sorted by position on each curve."""

    def __init__(self, points: pa.RecordBatch, curve_size: int):
        self._ids = points["ids"]
        self._units = _units(points["embedding"])
        self._least_ids = np.asarray(pc.list_element(self._ids, 0))
        # Concatenate the curves with enough padding that no window can span two of them.
        self._curve_starts = np.arange(len(points["positions"][0])) * 2 * curve_size
        positions = _to_matrix(points["positions"]) + self._curve_starts
        self._spots = np.sort(positions, axis=None)
        self._rows = np.argsort(positions, axis=None) // positions.shape[1]

    def search(self, probes: pa.RecordBatch, window: int, k: int) -> pa.RecordBatch:
        """Return each probe's top ``k`` candidates, with its comparison count in ``compared`` on the first row."""
        positions = _to_matrix(probes["positions"]) + self._curve_starts
        starts, ends = np.searchsorted(
            self._spots, [positions - window, positions + window + 1]
        )
        matches = []
        for probe_idx, (vector, start, end) in enumerate(
            zip(_units(probes["embedding"]), starts, ends)
        ):
            candidates = np.flatnonzero(
                np.bincount(self._rows[concat_ranges(start, end - start)])
            )
            if len(candidates):
                shortlist = candidates[
                    _top_k_candidate_mask(
                        self._units.take(candidates, axis=0) @ vector, k
                    )
                ]
                scores = (vector * self._units[shortlist]).sum(axis=1)
                top_k = np.lexsort((self._least_ids[shortlist], -scores))[:k]
                matches += zip(
                    repeat(probe_idx),
                    shortlist[top_k],
                    scores[top_k],
                    [len(candidates), *[0] * k],
                )
        matches = np.array(
            matches,
            [("probe", int), ("point", int), ("score", float), ("compared", int)],
        )
        id_columns = {
            "point": probes["point"].take(matches["probe"]),
            "ids": self._ids.take(matches["point"]),
        }
        return pa.record_batch(
            {**id_columns, "score": matches["score"], "compared": matches["compared"]}
        )


class HilbertIndex:
    """A ``k``-nearest-neighbour index over the ``vec_id`` and ``embedding`` columns of ``embeddings``.

    Rows are skipped if the id is null, or if the vector is null, all zeros or has a null or non-finite
    component. Cosine similarity is undefined across dimensions, so each dimension is searched separately.
    Duplicate rows count once, and other columns are ignored.
    Identical vectors are deduplicated into one *point* that keeps their ``k + 1`` smallest ids, so duplicates
    add no search cost.

    Projection scaling is fitted on at most ``sample_rows`` points. Positions come from a range-partitioned
    sort of all points.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        k: int = 5,
        curves: int = 16,
        sample_rows: int = 4096,
        seed: int = 0,
    ):
        require_positive(k=k, curves=curves, sample_rows=sample_rows)
        self._k = k
        valid_df = embeddings.select("vec_id", "embedding").filter(_IS_VALID_EMBEDDING)
        point_key = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias(
            "point"
        )
        self._rows = valid_df.select("*", point_key)

        rank = dense_rank().over(Window.partitionBy("point").orderBy("vec_id"))
        by_point = (
            self._rows.withColumn("rank", rank)
            .filter(col("rank") <= k + 1)
            .groupBy("point", "embedding")
        )
        points = checkpoint_and_cleanup(
            by_point.agg(expr("sort_array(collect_set(bigint(vec_id))) AS ids"))
        )
        self.size, modal_dim = points.select(
            count("*"), mode(size("embedding"), deterministic=True)
        ).first()
        self._points = (
            self._positioned(points, modal_dim, curves, sample_rows, seed)
            if self.size
            else None
        )

    def nearest(self, queries: Column, window: int | None = None) -> DataFrame:
        """Find the nearest neighbours of each row whose ``vec_id`` matches ``queries``, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine ``score``; ties go to the smaller id.
        ``window`` is the number of positions searched on each side and defaults to :meth:`window_for`. If there
        are fewer than ``k`` other rows, all are returned, so an empty table gives an empty result.
        """
        query_df = (
            self._rows.filter(queries)
            .selectExpr("bigint(vec_id) AS query_id", "point")
            .distinct()
        )
        if not self.size:
            return query_df.selectExpr(
                "query_id", "0 AS rank", "0L AS vec_id", "0D AS score"
            )
        matches = self._search(
            self._probes(queries), max(self._k, window or self.window_for(queries))
        )
        top_k = _rank_top_k(
            matches.selectExpr("point", "explode(ids) AS vec_id", "score"),
            "point",
            self._k + 1,
        )
        return _rank_top_k(
            query_df.join(checkpoint_and_cleanup(top_k), "point").filter(
                "vec_id != query_id"
            ),
            "query_id",
            self._k,
        )

    def comparisons(self, queries: Column, window: int) -> float:
        """Return the average number of points compared per query, including the query's own point."""
        if not self.size:
            return 0.0
        matches = self._search(self._probes(queries), max(self._k, window))
        return matches.selectExpr(
            "nvl(try_divide(sum(compared), count(DISTINCT point)), 0)"
        ).first()[0]

    def window_for(
        self, queries: Column, recall: float = 0.97, trial_queries: int = 256
    ) -> int:
        """Return the smallest window that achieves ``recall`` on a sample of up to ``trial_queries`` queries.

        Sampled queries are compared with every point, one block at a time. The window stays small for clustered
        data or low intrinsic dimensionality. For uniformly distributed vectors it grows almost linearly with the table.
        """
        sample = self._probes(queries).orderBy("point").limit(trial_queries).toArrow()
        k = self._k + 1
        if not len(sample) or self.size <= k:
            return self._k
        probes_by_dim = _group_by_length(sample)

        def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[start : start + _BLOCK_SIZE]
                for batch in batches
                for start in range(0, len(batch), _BLOCK_SIZE)
            ):
                for dim, points in _group_by_length(block).items():
                    if probes := probes_by_dim.get(dim):
                        probe_idx, point_idx, scores = _top_k_pairs(probes, points, k)
                        distances = np.abs(
                            _to_matrix(probes["positions"])[probe_idx]
                            - _to_matrix(points["positions"])[point_idx]
                        )
                        pairs = {
                            "probe": probes["point"].take(probe_idx),
                            "ids": points["ids"].take(point_idx),
                        }
                        yield from pa.table(
                            {**pairs, "score": scores, "apart": distances.min(axis=1)}
                        ).to_batches()

        schema = self._points.selectExpr(
            "point AS probe", "ids", "0D AS score", "0L AS apart"
        ).schema
        scored_pairs = self._points.mapInArrow(search_exact, schema)
        rank = row_number().over(
            Window.partitionBy("probe").orderBy(desc("score"), "ids")
        )
        neighbours = (
            scored_pairs.withColumn("rank", rank)
            .filter(f"rank <= {k} AND apart > 0")
            .select("apart")
        )
        distances = neighbours.toArrow()["apart"]
        return (
            int(np.quantile(distances, recall, method="inverted_cdf"))
            if len(distances)
            else self._k
        )

    def _positioned(
        self,
        points: DataFrame,
        modal_dim: int,
        curve_count: int,
        sample_rows: int,
        seed: int,
    ) -> DataFrame:
        """Add each point's 0-based ``positions`` on the curves. Points of the same dimension are contiguous."""
        sample_keys = (
            points.filter(size("embedding") == modal_dim)
            .select("point")
            .orderBy("point")
            .limit(sample_rows)
        )
        sample = (
            points.join(broadcast(sample_keys), "point")
            .orderBy("point")
            .limit(sample_rows)
            .toArrow()
        )
        curves = Curves.fit(_units(sample["embedding"]), curve_count, seed)

        def compute_curve_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dim, rows in (
                group for batch in batches for group in _group_by_length(batch).items()
            ):
                keys = curves.keys(_pad_or_fold(_units(rows["embedding"]), modal_dim))
                keys = np.column_stack(
                    [
                        np.tile(
                            np.frombuffer(dim.to_bytes(4), np.uint8), (len(keys), 1)
                        ),
                        keys,
                    ]
                )
                curve_idx, row_idx = np.divmod(np.arange(len(keys)), len(rows))
                blobs = to_blobs(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
                yield pa.record_batch(
                    {
                        "curve": curve_idx,
                        "key": blobs,
                        "point": rows["point"].take(row_idx),
                    }
                )

        keyed = points.mapInArrow(
            compute_curve_keys,
            points.selectExpr("0L AS curve", "X'' AS key", "point").schema,
        )
        numbered = SortedRows(
            keyed.repartitionByRange(*keyed.columns).sortWithinPartitions(keyed.columns)
        ).numbered()
        positions = expr(
            f"transform(sort_array(collect_list(line_no)), n -> (n - 1) % {self.size}) AS positions"
        )
        return checkpoint_and_cleanup(
            points.join(numbered.groupBy("point").agg(positions), "point")
        )

    def _probes(self, queries: Column) -> DataFrame:
        return self._points.join(
            self._rows.filter(queries).select("point").distinct(), "point"
        )

    def _visits(self, probes: DataFrame, window: int) -> DataFrame:
        """Map each probe's ``point`` to every ``block`` that may contain a candidate, using positions only.

        Curves are split into buckets of ``window`` positions, so a search window overlaps at most three buckets.
        """
        buckets_expr = f"posexplode(transform(positions, position -> position DIV {window})) AS (curve, stretch)"
        key_exprs = ["size(embedding) AS length", buckets_expr]
        join_keys = ["length", "curve", "stretch"]
        block_lookup = checkpoint_and_cleanup(
            self._points.selectExpr(f"{_BLOCK_ID_EXPR} AS block", *key_exprs).distinct()
        )
        adjacent_buckets = expr("explode(sequence(stretch - 1, stretch + 1))")
        probe_buckets = probes.selectExpr("point", *key_exprs).withColumn(
            "stretch", adjacent_buckets
        )
        return (
            spread_join(probe_buckets, block_lookup, join_keys)
            .select("point", "block")
            .distinct()
        )

    def _search(self, probes: DataFrame, window: int) -> DataFrame:
        """Return each probe's ``point`` with the ``ids`` and ``score`` of its top candidates in each block."""
        k, point_count, window, probes = (
            self._k + 1,
            self.size,
            min(window, self.size),
            checkpoint_and_cleanup(probes),
        )

        def search_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Index each block's points, which sort first, in memory, then stream its probes without buffering."""
            for side, runs in groupby(
                split_batches_by_key(batches, "side"), lambda run: run[0]
            ):
                if side % 2 == 0:
                    block = _Block(
                        pa.concat_batches([rows for _, rows in runs]), point_count
                    )
                else:
                    yield from (block.search(rows, window, k) for _, rows in runs)

        build_side = self._points.selectExpr("*", f"{_BLOCK_ID_EXPR} * 2 AS side")
        probe_side = probes.join(self._visits(probes, window), "point").selectExpr(
            "*", "block * 2 + 1 AS side"
        )
        combined = build_side.unionByName(probe_side.drop("block"))
        partition_count = min(MAX_PARTITIONS, point_count // _BLOCK_SIZE + 1)
        by_block = combined.repartitionById(
            partition_count, expr(f"int(side DIV 2 % {partition_count})")
        ).sortWithinPartitions("side")
        return by_block.mapInArrow(
            search_blocks,
            combined.selectExpr("point", "ids", "0D AS score", "0L AS compared").schema,
        )


def _rank_top_k(matches: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the top ``k`` distinct ids per group, as the group column, ``rank``, ``vec_id`` and ``score``."""
    deduplicated = matches.groupBy(group_col, "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select(group_col, rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
