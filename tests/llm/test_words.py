from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm.arrays import text_slices
from linemill.llm.frames import sparse_left_join
from linemill.llm.words import Words
from tests.llm.corpus import split_words

CHARACTERS = "aAbÉé\x00\x1c\xa0\U0001f9ed \t\n\v\f\r"
texts = st.lists(
    st.none() | st.text(CHARACTERS, max_size=40) | st.text("ab", max_size=30)
)


@given(texts)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(texts, st.integers(1, 50))
def test_slices_cover_every_text_exactly_once(texts, slice_bytes):
    assert [
        text
        for row_slice in text_slices(pa.array(texts, pa.string()), slice_bytes)
        for text in texts[row_slice]
    ] == texts


def test_offsets_count_code_points():
    words = Words(pa.array(["ää b", "\U0001f9ed é c"]))
    assert words.characters_before(
        words.text_of(np.arange(5)), words.starts
    ).tolist() == [0, 3, 0, 2, 4]


def test_sparse_join_matches_left_join_despite_filter_false_positives(
    spark, no_broadcast
):
    left_df = spark.range(200_000)
    right_df = spark.range(0, 6_000_000, 3).selectExpr("id", "-id AS fact")
    joined_df = sparse_left_join(left_df, right_df, ["id"])
    assert joined_df.selectExpr("count(*)", "count_if(fact = -id)").first() == (
        200_000,
        66_667,
    )
