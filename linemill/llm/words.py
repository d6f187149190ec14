"""Vectorised word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_blobs,
    mix64,
    concat_ranges,
)

WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han, and supplementary Han.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x107F),
    (0x1780, 0x17FF),
    (0x3000, 0x9FFF),
    (0x20000, 0x3FFFF),
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def pad_bytes(data: bytes) -> np.ndarray:
    """Right-pad with spaces so that an 8-byte read is safe at any offset."""
    return np.frombuffer(data + b" " * 8, np.uint8)


def read_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read ``lengths`` bytes (at most 8) at each offset of padded data as a little-endian uint64."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each span of padded data."""
    lengths = ends - starts
    sums = read_bytes(data, starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = concat_ranges(1, extra_blocks) << 3
    blocks = read_bytes(data, starts[span_ids] + offsets, lengths[span_ids] - offsets)
    sums[long_spans] += np.add.reduceat(
        mix64(blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_bounds(extra_blocks)[:-1],
    )
    return mix64(sums)


def hash_with_positions(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Mix word hashes with their positions. Summing the results gives an order-sensitive hash of the sequence."""
    return mix64(hashes + positions.view(np.uint64) * GOLDEN_GAMMA)


def _find_unspaced_char_boundaries(data: np.ndarray) -> np.ndarray:
    """Return start and end offsets of unspaced-script characters in padded data, detected by their first two bytes."""
    starts = np.flatnonzero(data >= 0xE0)
    prefixes = data[starts].astype(np.int64) << 8 | data[starts + 1]
    limits = [
        int.from_bytes(chr(code).encode()[:2]) + is_end
        for bounds in _UNSPACED_SCRIPT_RANGES
        for is_end, code in enumerate(bounds)
    ]
    starts = starts[np.searchsorted(limits, prefixes, side="right") % 2 == 1]
    return np.concatenate([starts, starts + 3 + (data[starts] >= 0xF0)])


class Words:
    """The words of a text column: runs of characters other than ``separators``, with A-Z lower-cased.

    A null text has no words. Words are identified by 64-bit hashes. With ``split_unspaced``, each character of a
    script that is written without spaces is a separate word.

    Attributes:
        data: the UTF-8 bytes of all texts, lower-cased, with each separator replaced by a space.
        text_starts: the start offset of each text in ``data``, followed by the end offset of the last one.
        starts, ends: the byte offsets of each word in ``data``.
        hashes: the hash of each word.
        bounds, counts: the word index bounds and word count of each text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: str = WHITE_SPACE,
        split_unspaced: bool = False,
    ):
        raw, self.text_starts = from_blobs(texts)
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        self.data = pad_bytes(raw.tobytes().translate(translation_table))
        in_word = self.data != _SPACE
        continues_word = np.zeros(len(in_word), bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
        continues_word[self.text_starts] = False
        if split_unspaced:
            continues_word[_find_unspaced_char_boundaries(self.data)] = False
        self.starts = np.flatnonzero(in_word > continues_word)
        self.ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def grams(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram at the given offsets from each word. See :meth:`fits` for handling text boundaries."""
        count = len(self.hashes)
        padded_hashes = np.concatenate([self.hashes, np.zeros(max(offsets), np.uint64)])
        ngram_hashes = np.zeros(count, np.uint64)
        for offset, weight in zip(
            offsets, mix64(np.array(offsets, np.uint64) + GOLDEN_GAMMA) | 1
        ):
            ngram_hashes += padded_hashes[offset : offset + count] * weight
        return ngram_hashes

    def fits(self, span_length: int) -> np.ndarray:
        """Return a mask of the words that start a span of ``span_length`` words within a single text."""
        mask = np.ones(len(self.hashes), bool)
        tail_counts = np.minimum(self.counts, span_length - 1)
        mask[concat_ranges(self.bounds[1:] - tail_counts, tail_counts)] = False
        return mask

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def characters_before(
        self, text_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        starts = self.text_starts[text_ids]
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )
