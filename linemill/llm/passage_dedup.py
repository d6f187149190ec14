"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat in a corpus.

A substring of ``width`` bytes is a duplicate if the suffix starting there shares that many leading bytes with an
adjacent suffix array entry. This does not require a corpus-wide suffix array. Texts are split into segments so that
equal substrings fall in segments with the same anchor (:mod:`~linemill.llm.anchors`), and only segments whose anchor
occurs more than once are shuffled. Tasks batch them into *collections* of bounded size and build each collection's
Burrows-Wheeler transform and longest common prefixes column by column (:mod:`~linemill.llm.burrows_wheeler`). This
is quadratic in string length, so the long anchor in each segment is first replaced with a short surrogate.

Identical texts or segments are processed once, with a copy count. When an anchor is skewed (shared by very many
distinct segments, as at the boundary of a frequently quoted passage), its segments are treated as a separate corpus
and split recursively at longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
)

from linemill.arguments import require_positive
from linemill.llm.anchors import split_segments
from linemill.llm.arrays import (
    lengths_to_bounds,
    from_blobs,
    concat_ranges,
    reduce_rows,
    run_bounds,
    to_blobs,
    to_lists,
)
from linemill.llm.burrows_wheeler import longest_repeats, transform
from linemill.llm.frames import (
    nest_documents,
    sparse_left_join,
    spread_join,
    checkpoint_and_cleanup,
    text_digest,
    apply_text_udf,
)
from linemill.operators.joins import split_by_bloom_filter
from linemill.session import compute_partition_count
from linemill.sources.listing import TaskFolder
from linemill.sources.workspace import scratch_folder

WIDTH = 400

_SEGMENTS_TYPE = "ARRAY<STRUCT<anchor: BIGINT, start: INT, length: INT, uses: INT>>"
_SEGMENTS_PER_TASK = 1 << 15
# Segments with a skewed anchor are split again, reducing the windows per segment by this factor.
_ANCHOR_REFINEMENT_FACTOR = 16
# An anchor's surrogate is a marker byte that never occurs in UTF-8, followed by an integer id.
_SURROGATE_DTYPE = np.dtype([("mark", np.uint8), ("number", np.uint32)])
_SURROGATE_MARKER = 0xFF


def remove_repeated_passages(
    documents: DataFrame,
    width: int = WIDTH,
    collection_segments: int = 8192,
    crowd_segments: int = 512,
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a substring of ``width`` UTF-8 bytes that also occurs elsewhere.

    All occurrences are removed, including the first. Occurrences may be in the same text and may overlap, but never
    span texts. Adds ``removed``, the merged byte ranges in ascending order with a 0-based ``start`` and exclusive
    ``end``, and ``kept``, the remaining bytes. ``kept`` is binary because a range may end mid-character. Existing
    columns with those two names are replaced, and all others pass through.

    Matching uses only the text, so ``doc_id`` may be null or non-unique, and a duplicate row counts as repeated text.
    Null text is treated as empty. Each text is processed whole, so working memory is a few times the longest text.
    Empty input gives an empty result.

    ``collection_segments`` is the approximate number of segments per collection. Anchors with more than
    ``crowd_segments`` distinct segments are treated as skewed and split further. Neither affects the result.
    """
    require_positive(
        width=width,
        collection_segments=collection_segments,
        crowd_segments=crowd_segments,
    )
    texts = documents.select(
        text_digest(), col("text").cast("binary"), lit(1).cast("long").alias("copies")
    )
    spans = _RepeatFinder(width, collection_segments, crowd_segments).repeats(
        texts, choices=width // 4 + 1
    )
    joined = sparse_left_join(
        nest_documents(documents),
        checkpoint_and_cleanup(_merge_spans(spans)),
        ["digest"],
    ).selectExpr(
        "row",
        "coalesce(removed, array()) AS removed",
        "binary(coalesce(row.text, '')) AS bytes",
    )
    kept_slices_expr = """zip_with(array_prepend(removed.end, 0), array_append(removed.start, length(bytes)),
        (start, end) -> string(substr(bytes, start + 1, end - start)))"""
    row = col("row").withField("removed", col("removed")).withField("kept", col("kept"))
    return (
        joined.selectExpr("*", f"binary(array_join({kept_slices_expr}, '')) AS kept")
        .select(row.alias("row"))
        .select("row.*")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    is_run_start = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = spans.withColumn("begins", is_run_start).withColumn(
        "run", count_if("begins").over(window_spec)
    )
    runs = numbered.groupBy("digest", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("digest").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated substrings of ``width`` bytes.

    Input *strings* have ``digest``, binary ``text`` and ``copies``. Output *spans* have ``digest``, ``start``, ``end``.
    """

    width: int
    collection_segments: int
    crowd_segments: int

    def repeats(self, strings: DataFrame, choices: int) -> DataFrame:
        """Return possibly overlapping spans that cover exactly the repeated windows in ``strings``."""
        strings = strings.filter(length("text") >= self.width)
        segmented = checkpoint_and_cleanup(self._cut(strings, choices))
        duplicate_text_spans = segmented.filter("copies > 1").selectExpr(
            "digest", "0 AS start", "size AS end"
        )
        segments = self._contested(strings, segmented)
        occurrences = checkpoint_and_cleanup(
            segments.select("*", _digest(), length("text").alias("size")).drop("text")
        )
        distinct_segments = checkpoint_and_cleanup(
            occurrences.groupBy("anchor", "digest", "size").agg(
                F.sum("copies").alias("copies")
            )
        )
        anchor_stats = distinct_segments.groupBy("anchor").agg(
            F.count("*").alias("segments"), F.min("copies").alias("least")
        )
        unresolved_anchors = checkpoint_and_cleanup(anchor_stats.filter("least = 1"))

        # When choices == 1 the anchor is the whole window, so distinct segments share it only on a hash collision.
        is_skewed = (col("segments") > self.crowd_segments) & lit(choices > 1)
        segment_counts = dict(
            unresolved_anchors.groupBy(is_skewed).sum("segments").collect()
        )
        segment_spans = distinct_segments.filter("copies > 1").selectExpr(
            "digest", "0 AS start", "size AS end"
        )
        for skewed, count in segment_counts.items():
            anchors = unresolved_anchors.filter(is_skewed == skewed).select("anchor")
            candidates = (
                _filter_by_anchors(segments, anchors)
                .groupBy("anchor", "text")
                .agg(F.sum("copies").alias("copies"))
            )
            candidates = candidates.select("*", _digest())
            new_spans = (
                self.repeats(
                    checkpoint_and_cleanup(candidates),
                    -(-choices // _ANCHOR_REFINEMENT_FACTOR),
                )
                if skewed
                else self._compare(candidates, count, choices)
            )
            segment_spans = segment_spans.union(new_spans)
        # A frequently quoted segment has many occurrences and overlapping spans. Merge spans first to limit join fan-out.
        unresolved_occurrences = occurrences.filter("copies = 1").select(
            "digest", "owner", "offset"
        )
        joined_spans = spread_join(
            unresolved_occurrences,
            checkpoint_and_cleanup(_merge_spans(segment_spans)),
            ["digest"],
        ).selectExpr("*", "inline(removed)")
        return duplicate_text_spans.union(
            joined_spans.selectExpr("owner", "offset + start", "offset + end")
        )

    def _cut(self, strings: DataFrame, choices: int) -> DataFrame:
        """Segment the strings, returning ``digest``, ``copies``, ``size`` and ``segments`` per distinct string."""
        width = self.width

        def segment_texts(texts: pa.Array) -> pa.Array:
            segments = split_segments(*from_blobs(texts), width, choices)
            fields = {
                name: getattr(segments, name).astype(np.int32)
                for name in ("start", "length", "uses")
            }
            return to_lists(
                pa.record_batch(
                    {"anchor": segments.anchor, **fields}
                ).to_struct_array(),
                segments.bounds,
            )

        segmented = strings.withColumn(
            "segments", apply_text_udf(segment_texts, _SEGMENTS_TYPE)
        )
        agg_exprs = (
            "sum(copies) AS copies",
            "max(size) AS size",
            "first(segments) AS segments",
        )
        return (
            segmented.withColumn("size", length("text"))
            .groupBy("digest")
            .agg(*map(expr, agg_exprs))
        )

    @staticmethod
    def _contested(strings: DataFrame, segmented: DataFrame) -> DataFrame:
        """Return segments with a repeated anchor, as ``anchor``, ``text``, ``copies``, ``owner`` and ``offset``."""
        occurrences = segmented.selectExpr("digest", "copies", "inline(segments)")
        anchor_flags = occurrences.groupBy("anchor").agg(
            expr("sum(uses) > 1 AND min(copies) = 1 AS is_contested")
        )
        candidates = _filter_by_anchors(
            occurrences,
            checkpoint_and_cleanup(
                anchor_flags.filter("is_contested").select("anchor")
            ),
        )
        segment_list = collect_list(struct("anchor", "start", "length")).alias(
            "segments"
        )
        candidates_by_text = checkpoint_and_cleanup(
            candidates.groupBy("digest", "copies").agg(segment_list)
        )
        texts = split_by_bloom_filter(
            strings.select("digest", "text"), candidates_by_text, ["digest"]
        )[0].dropDuplicates(["digest"])
        segments_expr = """inline(transform(segments, each ->
            named_struct('anchor', each.anchor, 'offset', each.start, 'text', substr(text, each.start + 1, each.length))
        ))"""
        return checkpoint_and_cleanup(
            texts.join(candidates_by_text.hint("merge"), "digest")
        ).selectExpr("digest AS owner", "copies", segments_expr)

    def _compare(self, segments: DataFrame, count: int, choices: int) -> DataFrame:
        """Return the spans of repeated windows among ``count`` distinct segments."""
        spark = segments.sparkSession
        width = self.width
        collection_size = self.collection_segments
        by_anchor = segments.repartition(
            compute_partition_count(spark, count, _SEGMENTS_PER_TASK), "anchor"
        )
        schema = segments.selectExpr("digest", "0 AS start", "0 AS end").schema
        with scratch_folder(spark, "transforms") as scratch:
            folder = TaskFolder.at(scratch)

            def search_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for collection in _split_collections(batches, collection_size):
                    yield from _search_collection(collection, width, choices, folder)

            return checkpoint_and_cleanup(
                by_anchor.sortWithinPartitions("anchor").mapInArrow(
                    search_partition, schema
                )
            )


def _filter_by_anchors(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    return spread_join(
        split_by_bloom_filter(rows, anchors, ["anchor"])[0], anchors, ["anchor"], "semi"
    )


def _digest() -> Column:
    return text_digest(col("text").cast("string"))


def _split_collections(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor, splitting at the first anchor boundary after every ``size`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(
            split_points := (
                anchor_starts := run_bounds(np.asarray(buffer["anchor"]))[:-1]
            )[anchor_starts >= size]
        ):
            yield buffer[: split_points[0]]
            buffer = buffer[split_points[0] :]
    if buffer is not None:
        yield buffer


def _search_collection(
    collection: pa.RecordBatch, width: int, choices: int, folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows in a collection.

    An anchor is replaced only if its surrogate is shorter and the anchor occurs exactly once in each of its segments.
    """
    data, bounds = from_blobs(collection["text"])
    segments = split_segments(data, bounds, width, choices)
    group_bounds = run_bounds(np.asarray(collection["anchor"]))
    anchor_bytes = width - choices + 1
    is_eligible = (reduce_rows(np.add, segments.uses, segments.bounds) == 1) & (
        reduce_rows(np.maximum, data, bounds) < _SURROGATE_MARKER
    )
    use_surrogate = np.repeat(
        reduce_rows(np.logical_and, is_eligible, group_bounds), np.diff(group_bounds)
    ) & (anchor_bytes > _SURROGATE_DTYPE.itemsize)

    surrogate_batch = collection.filter(use_surrogate)
    literal_batch = collection.filter(~use_surrogate)
    if len(surrogate_batch):
        encoded = _replace_with_surrogates(
            *from_blobs(surrogate_batch["text"]),
            segments.anchor_start[segments.bounds[:-1]][use_surrogate],
            anchor_bytes,
        )
        yield _windows_to_spans(
            surrogate_batch,
            *_find_repeated_windows(
                *encoded, width - anchor_bytes + _SURROGATE_DTYPE.itemsize, folder
            ),
            width,
        )
    if len(literal_batch):
        yield _windows_to_spans(
            literal_batch,
            *_find_repeated_windows(*from_blobs(literal_batch["text"]), width, folder),
            width,
        )


def _replace_with_surrogates(
    data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace ``size`` bytes at each string's offset with a surrogate. Surrogates match if and only if the bytes do."""
    starts = bounds[:-1] + offsets
    sizes = np.full(len(offsets), size)
    surrogates = np.empty(len(offsets), _SURROGATE_DTYPE)
    surrogates["mark"] = _SURROGATE_MARKER
    surrogates["number"] = (
        to_blobs(data[concat_ranges(starts, sizes)], lengths_to_bounds(sizes))
        .dictionary_encode()
        .indices
    )
    encoded = data.copy()
    encoded[concat_ranges(starts, np.full(len(offsets), _SURROGATE_DTYPE.itemsize))] = (
        surrogates.view(np.uint8)
    )
    bytes_saved = sizes - _SURROGATE_DTYPE.itemsize
    return np.delete(
        encoded, concat_ranges(starts + _SURROGATE_DTYPE.itemsize, bytes_saved)
    ), bounds - lengths_to_bounds(bytes_saved)


def _find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, width: int, folder: TaskFolder
) -> tuple[np.ndarray, ...]:
    """Return the string index and offset of every window that occurs more than once."""
    window_starts = np.flatnonzero(
        longest_repeats(transform(data, bounds, *folder.open()), bounds) >= width
    )
    string_idx = np.searchsorted(bounds, window_starts, side="right") - 1
    return string_idx, (window_starts - bounds[string_idx]).astype(np.int32)


def _windows_to_spans(
    segments: pa.RecordBatch, segment_idx: np.ndarray, offsets: np.ndarray, width: int
) -> pa.RecordBatch:
    runs = run_bounds(segment_idx, offsets - np.arange(len(offsets)))
    spans = {
        "start": offsets[runs[:-1]],
        "end": reduce_rows(np.maximum, offsets, runs) + width,
    }
    return pa.record_batch(
        {"digest": segments["digest"].take(segment_idx[runs[:-1]]), **spans}
    )
