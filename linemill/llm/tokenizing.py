"""Tokenize documents into chunks of token IDs that fit a training sequence."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linemill.arguments import PathLike, require_positive
from linemill.llm.arrays import (
    lengths_to_bounds,
    from_blobs,
    concat_ranges,
    lengths_to_row_indices,
    slice_batches,
    to_blobs,
)
from linemill.llm.words import hash_spans, pad_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_CACHE_SLOT_DTYPE = np.dtype(
    [("key", np.uint64), ("start", np.int32), ("length", np.int32)]
)
_SLOT_BITS = 22
_REMEMBERED_IDS = 1 << 24


class CachingEncoder:
    """Tokenizer wrapper that caches each word's encoding and produces identical token IDs.

    A byte-level tokenizer never merges a word with the whitespace, period or comma after it, so texts
    can be split there and each segment looked up. The cache uses about 130 MB regardless of the corpus.
    For other tokenizer types, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _preserves_word_boundaries(json.loads(definition))
        self._ends_in_space = _build_whitespace_suffix_table()
        self._slots = np.zeros(1 << _SLOT_BITS, _CACHE_SLOT_DTYPE)
        self._ids = np.empty(_REMEMBERED_IDS, TOKEN_ID)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array of token IDs, without special tokens. Null is treated as empty."""
        raw, text_starts = from_blobs(texts)
        if self._used > _REMEMBERED_IDS - len(raw):
            self._slots.fill(0)
            self._used = 0
        data = pad_bytes(raw.tobytes())
        splits = self._cuts(data, text_starts)
        key_indices, keys = pd.factorize(hash_spans(data, splits[:-1], splits[1:]))
        slot_indices = (keys >> 64 - _SLOT_BITS).view(np.int64)
        slots = self._slots.take(slot_indices)

        key_to_span = np.empty(len(keys), np.int64)
        key_to_span[key_indices] = np.arange(len(key_indices))
        misses = np.flatnonzero(slots["key"] != keys)
        slots[misses] = self._remember(
            keys[misses],
            to_blobs(raw, splits).take(key_to_span[misses]).cast(pa.string()),
        )
        self._slots[slot_indices[misses]] = slots[misses]

        lengths = slots["length"][key_indices]
        return (
            self._ids[concat_ranges(slots["start"][key_indices], lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(splits, text_starts)],
        )

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        is_split = np.zeros(text_starts[-1] + 1, bool)
        if self._can_cut:
            unpadded = data[: text_starts[-1]]
            space_offsets = np.flatnonzero(
                (unpadded == ord(" ")) | (unpadded == ord("\n"))
            )
            is_split[space_offsets] = ~self._ends_in_space[
                data[space_offsets - 2], data[space_offsets - 1]
            ]
            punct_offsets = np.flatnonzero(
                (unpadded == ord(".")) | (unpadded == ord(","))
            )
            is_split[punct_offsets] = (data[punct_offsets - 1] >= ord("a")) & (
                data[punct_offsets - 1] <= ord("z")
            )
        is_split[text_starts] = True
        return np.flatnonzero(is_split)

    def _remember(self, keys: np.ndarray, words: pa.Array) -> np.ndarray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for start in range(0, len(strings), 256)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start : start + 256], add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        bounds = self._used + lengths_to_bounds(lengths)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1])
        self._ids[bounds[0] : bounds[-1]] = np.fromiter(
            chain.from_iterable(ids), TOKEN_ID
        )
        self._used = bounds[-1]
        return np.rec.fromarrays([keys, bounds[:-1], lengths], dtype=_CACHE_SLOT_DTYPE)


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or set(" \n.,") & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can mark the end of a UTF-8 whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for code_point in np.flatnonzero(
        np.strings.isspace(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
    ):
        *leading_bytes, last_byte = chr(code_point).encode()
        is_suffix[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return is_suffix


def tokenize_into_chunks(
    documents: DataFrame,
    piece_tokens: int = 2048,
    eos_id: int = 0,
    tokenizer_path: PathLike | None = None,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it into chunks of at most ``piece_tokens`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Only a document's first chunk can be shorter than
    ``piece_tokens``. Null or empty text produces one chunk containing only ``eos_id``. Every row is encoded,
    even if its ``doc_id`` is null or duplicated; other columns are dropped. Empty input produces empty output.

    ``tokenizer_path`` points to a ``tokenizers`` file on the submitting machine and defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    require_positive(piece_tokens=piece_tokens)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in slice_batches(batches):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = CachingEncoder(
                    broadcast_state.value["definition"]
                )
            ids, bounds = broadcast_state.value["encoder"].encode(batch["text"])
            yield _cut(
                batch["doc_id"],
                np.insert(ids, bounds[1:], eos_id),
                np.diff(bounds) + 1,
                piece_tokens,
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        encode_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, piece_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // piece_tokens)
    doc_indices = lengths_to_row_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * piece_tokens
    )
    lengths = np.minimum(ends, piece_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_blobs(ids, lengths_to_bounds(lengths)),
        }
    )
