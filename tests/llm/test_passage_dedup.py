from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from linemill.llm import anchors, passage_dedup
from linemill.llm.arrays import from_blobs
from linemill.llm.burrows_wheeler import END_SYMBOL, inverse_suffix_array, transform
from linemill.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sample_words,
    with_conflicting_columns,
)


def deduplicate_passages_brute_force(texts, width):
    """Yield each text's removed byte ranges and retained bytes, finding duplicates by counting all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[offset : offset + width]
        for text in encoded
        for offset in range(len(text) - width + 1)
    )
    for text in encoded:
        is_removed = np.zeros(len(text), bool)
        for offset in range(len(text) - width + 1):
            if counts[text[offset : offset + width]] > 1:
                is_removed[offset : offset + width] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~is_removed].tobytes()


def assert_matches_reference(spark, texts, width, **dedup_options):
    rows = sorted(
        remove_repeated_passages(
            create_documents_df(spark, enumerate(texts)), width, **dedup_options
        ).collect()
    )
    assert [(row["removed"], row["kept"]) for row in rows] == list(
        deduplicate_passages_brute_force(texts, width)
    )


@pytest.mark.parametrize("block_rows", [40, 10_000])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00ab", bytes(range(256))], ids=len)
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet, block_rows):
    rng = random.Random(block_rows)
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(25)]
    strings += [b"", alphabet, strings[0]]
    data, bounds = from_blobs(pa.array(strings))
    bwt = transform(data, bounds, LocalFileSystem(), str(tmp_path), block_rows)

    suffixes = sorted(
        (string[offset:], i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    preceding_symbols = [
        alphabet.index(strings[i][offset - 1]) + 1 if offset else END_SYMBOL
        for _, i, offset in suffixes
    ]
    assert bwt.symbols.tolist() == preceding_symbols
    assert bwt.common.tolist() == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    positions = [
        (i, offset) for i, string in enumerate(strings) for offset in range(len(string))
    ]
    assert [
        suffixes[row][1:] for row in inverse_suffix_array(bwt.symbols, bounds)
    ] == positions
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("choices", [1, 5, 12])
def test_segments_cover_each_window_once_and_identical_windows_share_anchor(
    monkeypatch, choices
):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 50)
    rng, width = random.Random(choices), 12
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 900, 5, 13, 400)
    ] + [b"abc" * 90]
    segments = anchors.split_segments(*from_blobs(pa.array(texts)), width, choices)
    anchors_by_window = defaultdict(set)
    counts = Counter()
    for text, (start, end) in zip(texts, pairwise(segments.bounds)):
        windows = [
            (offset, segments.anchor[segment])
            for segment in range(start, end)
            for offset in range(
                segments.start[segment],
                segments.start[segment] + segments.length[segment] - width + 1,
            )
        ]
        assert [offset for offset, _ in windows] == list(range(len(text) - width + 1))
        for offset, anchor in windows:
            anchors_by_window[text[offset : offset + width]].add(anchor)
            counts[text[offset : offset + width]] += 1
    assert segments.length.max() < 2 * choices + width - 1
    for window, (anchor,) in anchors_by_window.items():
        assert counts[window] == 1 or segments.uses[segments.anchor == anchor].sum() > 1


def test_matches_brute_force_on_duplicates_near_duplicates_and_quotations(spark):
    rng = random.Random(0)
    originals = [sample_words(rng, rng.randint(20, 600)) for _ in range(30)]
    quotation = " ".join(sample_words(rng, 200)).encode()
    near_duplicates = [apply_random_edits(rng, words, 4) for words in originals[2:12]]
    texts = [
        " ".join(words) for words in [*originals, *originals[:3], *near_duplicates]
    ]
    texts += [
        f"{i}{quotation[:size].decode(errors='ignore')}{i}"
        for i, size in enumerate(range(396, 404))
    ]
    texts.append(" ".join(2 * sample_words(rng, 90)))
    assert_matches_reference(spark, texts, 400)


@pytest.mark.parametrize("width", [1, 40])
def test_matches_brute_force_with_skewed_anchors_and_small_batches(
    spark, no_broadcast, width
):
    rng = random.Random(width)

    def sample_letters(count):
        return "".join(rng.choices("abé", k=count))

    passage = sample_letters(2 * width)
    texts = [
        sample_letters(30) + passage[rng.randrange(width) :] + sample_letters(30)
        for _ in range(60)
    ]
    assert_matches_reference(
        spark,
        [*texts, "z", "xy" * width],
        width,
        collection_segments=20,
        crowd_segments=3,
    )


def test_frequent_passage_does_not_cause_join_fanout(spark, monkeypatch):
    rng = random.Random(0)
    spread_join = passage_dedup.spread_join
    row_count_deltas = []

    def spy_on_join(df, *args):
        joined_df = spread_join(df, *args)
        row_count_deltas.append(joined_df.count() - df.count())
        return joined_df

    monkeypatch.setattr(passage_dedup, "spread_join", spy_on_join)
    passage = rng.randbytes(60).hex()
    texts = [f"{i}<{passage[max(0, i - 100) :]}>{i}" for i in range(160)]
    assert_matches_reference(spark, texts, 40, crowd_segments=3)
    assert max(row_count_deltas) <= 0


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "y" * 400),
        (0, "z" * 401),
        (9, "w" * 400),
        (9, "w" * 400),
        (8, "v" * 399),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).selectExpr("*", "1 AS removed", "2 AS kept")
    expected = [
        (*row, *CONFLICTING_COLUMNS, *result)
        for row, result in zip(
            rows, deduplicate_passages_brute_force([text for _, text in rows], 400)
        )
    ]
    actual = [
        (*row[:-2], list(map(tuple, row[-2])), row[-1])
        for row in remove_repeated_passages(documents_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_detects_duplicate_passage_at_end_of_large_document(spark):
    long_text = random.Random(0).randbytes(2_000_000).hex()
    rows = sorted(
        remove_repeated_passages(
            create_documents_df(spark, [(1, long_text), (2, f"<{long_text[-450:]}>")])
        ).collect()
    )
    assert [(row["removed"], row["kept"]) for row in rows] == [
        ([(len(long_text) - 450, len(long_text))], long_text[:-450].encode()),
        ([(1, 451)], b"<>"),
    ]
