from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemill.llm import tokenizing
from linemill.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from linemill.llm.tokenizing import TOKEN_ID, CachingEncoder, tokenize_into_chunks
from tests.llm.corpus import (
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    sample_words,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab Z1.,'s\n\t\r\x00\x1c\x85\u00a0\u2003\u3000àÅ中\U0001f9ed",
    " ",
    " the",
    "'re",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


def assert_token_ids_match(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return CachingEncoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_cached_token_ids_match_tokenizer(encoders, texts):
    assert_token_ids_match(*encoders, texts)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 300)
    encoder = CachingEncoder(read_tokenizer_definition())
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rng = random.Random(0)
    for count in [5, 20, 5, 400, 10] * 4:
        assert_token_ids_match(encoder, tokenizer, [" ".join(sample_words(rng, count))])


@given(st.lists(st.integers(1, 12), max_size=60))
def test_chunk_placement_minimizes_sum_of_squares(lengths):
    packer, gaps = SumOfSquaresPacker(12), []

    def compute_placement_cost(length, target_sequence):
        counts = Counter(
            gap - length * (sequence == target_sequence)
            for sequence, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for length in lengths:
        candidates = [sequence for sequence, gap in enumerate(gaps) if gap >= length]
        sequence, offset = packer.place(length)
        if candidates:
            assert compute_placement_cost(length, sequence) == min(
                compute_placement_cost(length, candidate) for candidate in candidates
            )
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence] <= 12 - length
        gaps[sequence] -= length


def test_packing_preserves_all_documents_with_low_padding_overhead(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(sample_words(rng, rng.randint(1, 90))) for _ in range(600)),
        "a" + " a" * 126,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    chunks_df = tokenize_into_chunks(documents_df, 128).selectExpr(
        "*", "1 AS pool", "2 AS offset"
    )
    packed_df = pack_pieces(chunks_df, 128, pool_pieces=250)
    sequences = {
        row[0]: np.frombuffer(row["ids"], TOKEN_ID)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            range(len(ids) % 128 or 128, len(ids) + 1, 128)
        ):
            expected[
                doc_id,
                chunk_index,
                max(0, end - 128),
                tuple(ids[max(0, end - 128) : end]),
            ] += 1
    assert expected == Counter(
        (
            *row[:3],
            tuple(sequences[row["sequence_id"]][row["offset"] :][: row["length"]]),
        )
        for row in packed_df.collect()
    )
    lengths = [len(ids) for ids in sequences.values()]
    assert sum(lengths) == sum(len(key[3]) * count for key, count in expected.items())
    assert max(lengths) == 128 and len(lengths) <= 1.02 * sum(lengths) / 128


def test_chunking_large_document_preserves_all_token_ids(spark):
    text = HUGE_TEXT[:2_100_000]
    chunks = sorted(
        tokenize_into_chunks(create_documents_df(spark, [(1, text)])).collect(),
        key=lambda row: row["piece"],
    )
    ids = np.frombuffer(b"".join(row["ids"] for row in chunks), TOKEN_ID)
    assert ids.tolist() == [
        *Tokenizer.from_str(read_tokenizer_definition())
        .encode(text, add_special_tokens=False)
        .ids,
        0,
    ]


def test_handles_empty_input(spark):
    assert (
        pack_pieces(tokenize_into_chunks(create_documents_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id BIGINT, piece INT, length BIGINT"
            ),
            8,
        )
