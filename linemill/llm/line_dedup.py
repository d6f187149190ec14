"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits of words.

Two lines are within ``k`` edits only if deleting at most ``k`` words from each makes them equal. So each
line emits the hashes of all such *variants*, and equal variants are joined (Bocek et al., "Fast
Similarity Search in Large Dictionaries"). A variant also records the *gaps* that its deletions left:
deletions at the same gap are one substitution, and all others count singly. All lines with the same
variant and gaps are thus equally good partners, and only the earliest of them takes part in the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    struct,
    xxhash64,
)

from linemill.llm.arrays import (
    lengths_to_bounds,
    even_slices,
    mix64,
    concat_ranges,
    reduce_rows,
    lengths_to_row_indices,
    slice_batches,
    to_blobs,
    to_lists,
)
from linemill.llm.frames import sparse_left_join, checkpoint_and_cleanup
from linemill.llm.words import Words, hash_with_positions
from linemill.operators.joins import split_by_bloom_filter
from linemill.operators.positions import SortedRows

# A document is its id and a hash of its text, so that rows without a unique id stay apart.
_DOCUMENT_KEY_COLUMNS = ["id", "version"]
_LINE_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "line_no"]
_NULL_ID_SENTINEL = 2**63 - 1
_VARIANTS_PER_BATCH = 1 << 17


def find_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """The lines that :func:`drop_repeated_lines` removes, and why.

    Returns ``doc_id``, ``line_no`` (from 0), and ``earlier_doc_id``, ``earlier_line_no`` and ``edits`` for
    the first equal line or, if there is none, the first one within the bound.
    """
    return _format_duplicate_report(
        _find_duplicates(documents, max_edits, min_words).distinct()
    )


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 8,
    count_spared: bool = False,
) -> DataFrame:
    """Remove from each ``text`` the lines that repeat an earlier line, and count them in ``lines_removed``.

    Lines end at LF and are ordered by ``doc_id``, then by position. They are compared as sequences of
    words, without regard to ASCII case and white space. A line goes if any earlier line, kept or not,
    is equal to it, or if both have ``min_words`` and differ by at most ``max_edits`` inserted, deleted or
    substituted words. A line of ``n`` words has about ``n ** max_edits`` variants. Blank lines stay.
    With ``count_spared``, ``lines_spared`` tells how many more would go but for ``min_words``.

    Every row comes back once, with its other columns unchanged; a column ``lines_removed`` is replaced.
    A null text stays null, and a text that loses all lines becomes empty. Rows without a ``doc_id`` come
    last. Rows with the same id and text are one document, and are treated alike. No rows give no rows.
    """
    found = _find_duplicates(documents, max_edits, min_words).withColumn(
        "goes", lit(True)
    )
    if count_spared:
        found = found.union(
            _find_exempt_matches(documents, max_edits, min_words).withColumn(
                "goes", lit(False)
            )
        )
    gone = "collect_set(line_no) FILTER (WHERE goes)"
    spared = f"size(collect_set(line_no)) - size({gone}) AS spared"
    removed = found.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        expr(f"{gone} AS gone"), expr(spared)
    )
    rows = documents.select(*_document_key(), struct("*").alias("row"))
    joined = sparse_left_join(
        rows, checkpoint_and_cleanup(removed), _DOCUMENT_KEY_COLUMNS
    )
    split = joined.selectExpr(
        "row",
        "gone",
        "spared",
        r"IF(gone IS NULL, NULL, split(row.text, '\n')) AS lines",
    )
    kept = r"array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n')"
    row = (
        col("row")
        .withField("text", expr(f"IF(gone IS NULL, row.text, {kept})"))
        .withField("lines_removed", expr("bigint(coalesce(array_size(gone), 0))"))
    )
    if count_spared:
        row = row.withField("lines_spared", expr("bigint(coalesce(spared, 0))"))
    return split.select(row.alias("row")).select("row.*")


def find_exempt_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """The lines that are within the bound of an earlier one, but do not repeat it since one of the two is too short.

    Has the columns of :func:`repeated_lines`, and lists only the first of equal lines. A line of up to
    ``max_edits`` words could be edited into any other such line, and is near none.
    """
    return _format_duplicate_report(
        _find_exempt_matches(documents, max_edits, min_words)
    )


def _find_exempt_matches(
    documents: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_short_lines(batch, max_edits + 1, min_words + max_edits - 1)
            for batch in slice_batches(batches)
        )

    texts = documents.select(*_document_key(), "text")
    short = texts.mapInArrow(
        pick, "id BIGINT, version BIGINT, line_no INT, line STRING, words BIGINT"
    )
    firsts = short.groupBy("line", "words").agg(
        F.min(struct(_LINE_KEY_COLUMNS)).alias("place")
    )
    ranked = _rank_lines(
        checkpoint_and_cleanup(firsts).selectExpr(
            "place.*", "line", f"words < {min_words} AS is_marked"
        )
    )
    return _find_near_duplicates(ranked, max_edits)


def _extract_short_lines(
    texts: pa.RecordBatch, least: int, most: int
) -> pa.RecordBatch:
    """The place and number of ``words`` of the lines that have so many, and the ``line`` with single spaces."""
    places, words = _split_lines(texts)
    is_short = (words.counts >= least) & (words.counts <= most)
    chosen = concat_ranges(words.bounds[:-1][is_short], words.counts[is_short])
    lengths = (words.ends - words.starts)[chosen]
    spelled = to_blobs(
        words.data[concat_ranges(words.starts[chosen], lengths)],
        lengths_to_bounds(lengths),
    ).view(pa.string())
    lines = pc.binary_join(
        to_lists(spelled, lengths_to_bounds(words.counts[is_short])), " "
    )
    return (
        places.filter(is_short)
        .append_column("line", lines)
        .append_column("words", pa.array(words.counts[is_short]))
    )


def _split_lines(texts: pa.RecordBatch) -> tuple[pa.RecordBatch, Words]:
    """The place and the words of every line."""
    split = pc.split_pattern(texts["text"].fill_null(""), "\n")
    counts = np.asarray(pc.list_value_length(split))
    places = texts.select(_DOCUMENT_KEY_COLUMNS).take(lengths_to_row_indices(counts))
    return places.append_column(
        "line_no", pa.array(concat_ranges(0, counts), pa.int32())
    ), Words(split.flatten())


def _format_duplicate_report(repeats: DataFrame) -> DataFrame:
    return repeats.selectExpr(
        f"nullif(id, {_NULL_ID_SENTINEL}) AS doc_id",
        "line_no",
        f"nullif(earlier.id, {_NULL_ID_SENTINEL}) AS earlier_doc_id",
        "earlier.line_no AS earlier_line_no",
        "edits",
    )


def _document_key() -> tuple[Column, Column]:
    return expr(f"coalesce(bigint(doc_id), {_NULL_ID_SENTINEL}) AS id"), xxhash64(
        "text"
    ).alias("version")


def _find_duplicates(documents: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """The place of each repeating line, the place of an ``earlier`` one, and the ``edits`` between them."""
    if not 0 <= max_edits < min_words:
        raise ValueError(
            f"max_edits must be from 0 to below min_words, not {max_edits!r}"
        )
    texts = documents.select(*_document_key(), "text")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _fingerprint_lines(batch, max_edits, min_words)
            for batch in slice_batches(batches)
        )

    schema = "id BIGINT, version BIGINT, line_no INT, high BIGINT, low BIGINT, anchors ARRAY<BIGINT>"
    lines = checkpoint_and_cleanup(texts.mapInArrow(describe, schema))
    first = F.min(struct(_LINE_KEY_COLUMNS)).alias("earlier"), any_value(
        "anchors"
    ).alias("anchors")
    firsts = checkpoint_and_cleanup(
        lines.groupBy("high", "low").agg(*first, F.count("*").alias("copies"))
    )
    equal = (
        lines.drop("anchors")
        .join(firsts.filter("copies > 1"), ["high", "low"])
        .filter(struct(_LINE_KEY_COLUMNS) != col("earlier"))
        .select(*_LINE_KEY_COLUMNS, "earlier", lit(0).alias("edits"))
    )
    return (
        equal.union(_find_near_duplicates(_find_candidates(texts, firsts), max_edits))
        if max_edits
        else equal
    )


def _fingerprint_lines(
    texts: pa.RecordBatch, max_edits: int, min_words: int
) -> pa.RecordBatch:
    """The place, 128-bit hash and anchors of every line that has words."""
    places, words = _split_lines(texts)
    placed = hash_with_positions(words.hashes, concat_ranges(0, words.counts))
    lines = {
        **{name: places[name] for name in _LINE_KEY_COLUMNS},
        "high": reduce_rows(np.add, placed, words.bounds).view(np.int64),
        "low": reduce_rows(np.add, mix64(placed), words.bounds).view(np.int64),
        "anchors": _compute_anchors(words, max_edits, min_words),
    }
    return pa.record_batch(lines).filter(words.counts > 0)


def _compute_anchors(words: Words, max_edits: int, min_words: int) -> pa.Array:
    """Hashes of a few stretches of each line, of which lines within the bound share at least one.

    Of ``k + 1`` stretches, ``k`` edits leave one whole, such that at most ``i`` edits lie before the ``i``-th and
    none after the last.
    """
    width = min_words // (max_edits + 1)
    is_long = words.counts >= min_words
    starts = words.bounds[:-1][is_long]
    ends = words.bounds[1:][is_long]
    stretches = [
        (i, starts + i * width + shift)
        for i in range(max_edits)
        for shift in range(-i, i + 1)
    ]
    within = np.arange(width)
    hashes = [
        hash_with_positions(
            words.hashes.take(first[:, None] + within, mode="clip"), i * width + within
        ).sum(axis=1)
        for i, first in [*stretches, (max_edits, ends - width)]
    ]
    return to_lists(
        np.stack(hashes, axis=1).ravel().view(np.int64),
        lengths_to_bounds(is_long * len(hashes)),
    )


def _find_candidates(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``rank`` in the corpus, ``place`` and ``line`` of the distinct lines that share an anchor with another.

    The others are within the bound of no line, so their variants need not be shuffled.
    """
    anchored = firsts.selectExpr("earlier.*", "explode(anchors) AS anchor")
    shared = checkpoint_and_cleanup(
        anchored.groupBy("anchor").count().filter("count > 1")
    )
    places = split_by_bloom_filter(anchored, shared, ["anchor"])[0].join(
        shared, "anchor", "semi"
    )
    wanted = checkpoint_and_cleanup(
        places.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            collect_set("line_no").alias("line_nos")
        )
    )
    picked = (
        "inline(transform(line_nos, i -> named_struct('line_no', i, 'line', lines[i])))"
    )
    lines = (
        split_by_bloom_filter(texts, wanted, _DOCUMENT_KEY_COLUMNS)[0]
        .selectExpr(*_DOCUMENT_KEY_COLUMNS, r"split(text, '\n') AS lines")
        .join(wanted, _DOCUMENT_KEY_COLUMNS)
        .selectExpr(*_DOCUMENT_KEY_COLUMNS, picked)
        .distinct()
    )
    return _rank_lines(lines.withColumn("is_marked", lit(True)))


def _rank_lines(lines: DataFrame) -> DataFrame:
    ranked = SortedRows(
        lines.repartitionByRange(*_LINE_KEY_COLUMNS).sortWithinPartitions(
            _LINE_KEY_COLUMNS
        )
    ).numbered("rank")
    return ranked.select(
        expr("2 * rank + int(is_marked) AS rank"),
        struct(_LINE_KEY_COLUMNS).alias("place"),
        "line",
    )


def _find_near_duplicates(suspects: DataFrame, max_edits: int) -> DataFrame:
    """Each line's earliest partner within the bound. One of the two must be *marked*, which an odd rank says."""

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for line, hashes, gaps in deletion_variants(
                Words(batch["text"]), max_edits
            ):
                gap_lists = to_lists(
                    gaps.ravel().astype(np.int32),
                    np.arange(len(line) + 1) * gaps.shape[1],
                )
                yield pa.record_batch(
                    {
                        "rank": batch["rank"].take(line),
                        "variant": hashes,
                        "gaps": gap_lists,
                    }
                )

    def distances(lines: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(
            *(
                map(bytes.split, pc.ascii_lower(side).cast(pa.binary()).to_pylist())
                for side in (lines, others)
            )
        )
        return pa.array([edit_distance(*pair, max_edits) for pair in pairs], pa.int32())

    ranked_texts = suspects.selectExpr("rank", "line AS text")
    variants = ranked_texts.mapInArrow(
        emit, "rank BIGINT, variant BIGINT, gaps ARRAY<INT>"
    )
    holders = variants.groupBy("variant").agg(
        (F.min("rank") < F.max("rank")).alias("several")
    )
    shared = checkpoint_and_cleanup(holders.filter("several").select("variant"))
    candidates = _candidates(
        split_by_bloom_filter(variants, shared, ["variant"])[0].join(
            shared, "variant", "semi"
        ),
        max_edits,
    )
    pairs = candidates.join(
        suspects.toDF("other_rank", "earlier", "other_line"), "other_rank"
    ).join(suspects, "rank")
    # A deterministic function would be evaluated once for the filter and again for the result.
    edits = arrow_udf(distances, "INT").asNondeterministic()("line", "other_line")
    verified = pairs.select("place", "earlier", edits.alias("edits")).filter(
        f"edits <= {max_edits}"
    )
    first = F.min(struct("earlier", "edits")).alias("first")
    return verified.groupBy("place").agg(first).select("place.*", "first.*")


def _candidates(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of a line's ``rank`` and the ``other_rank`` of an earlier line that its variants put within the bound.

    Lines are joined on a variant together with any subset of its gaps, which they then have in common.
    Each row meets at most ``2 * (max_edits + 1)`` others, however many lines or deletions give that variant.
    """
    subsets = variants.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS subset"
    )
    key = "xxhash64(variant, filter(gaps, (gap, i) -> bit_get(subset, i) = 1)) AS key"
    keyed = checkpoint_and_cleanup(
        subsets.selectExpr(
            "rank", key, "size(gaps) AS deleted", "bit_count(subset) AS common"
        )
    )
    kind = col("deleted").alias("other_deleted"), expr("rank % 2 AS other_mark")
    earliest = keyed.groupBy("key", *kind).agg(F.min("rank").alias("other_rank"))
    close = keyed.join(checkpoint_and_cleanup(earliest), "key").filter(
        f"deleted + other_deleted - common <= {max_edits}"
    )
    return (
        close.filter("other_rank < rank AND rank % 2 + other_mark > 0")
        .select("rank", "other_rank")
        .distinct()
    )


def deletion_variants(
    words: Words, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every way to delete at most ``most`` words from each text, in batches: the text, the variant's hash, its gaps.

    The ``j``-th deletion in front of the variant's word ``p`` is the gap ``p * most + j``.
    """
    positions = concat_ranges(0, words.counts)
    ends = words.bounds[1:]
    moved_left = [
        np.cumulative_sum(
            hash_with_positions(words.hashes, positions - by), include_initial=True
        )
        for by in range(most + 1)
    ]

    def continuing(
        text: np.ndarray, rest: np.ndarray, front: np.ndarray, gaps: np.ndarray
    ) -> Iterator[tuple]:
        """``front`` hashes the kept words before word ``rest``."""
        deleted = gaps.shape[1]
        sums = moved_left[deleted]
        choices = ends[text] - rest
        yield text, (front + sums[ends[text]] - sums[rest]).view(np.int64), gaps
        for rows in even_slices(choices, _VARIANTS_PER_BATCH) if deleted < most else ():
            parent = rows.start + lengths_to_row_indices(choices[rows])
            word = concat_ranges(rest[rows], choices[rows])
            gap = (positions[word] - deleted) * most
            gap += (gaps[parent] >= gap[:, None]).sum(axis=1)
            longer_front = front[parent] + sums[word] - sums[rest[parent]]
            yield from continuing(
                text[parent],
                word + 1,
                longer_front,
                np.column_stack([gaps[parent], gap]),
            )

    count = len(words.counts)
    return continuing(
        np.arange(count),
        words.bounds[:-1],
        np.zeros(count, np.uint64),
        np.empty((count, 0), np.int64),
    )


def edit_distance(first: Sequence, second: Sequence, limit: int) -> int:
    """The Levenshtein distance between two sequences, or ``limit + 1`` if it is above ``limit``."""
    same = next(
        (i for i, pair in enumerate(zip(first, second)) if pair[0] != pair[1]), None
    )
    if same is None:
        return min(abs(len(first) - len(second)), limit + 1)
    if not limit:
        return 1
    skips = (1, 1), (1, 0), (0, 1)
    return 1 + min(
        edit_distance(first[same + i :], second[same + j :], limit - 1)
        for i, j in skips
    )
