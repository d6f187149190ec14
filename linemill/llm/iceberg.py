"""Find terms that meet a minimum document frequency using level-wise prefix pruning.

A term's document frequency cannot exceed that of its prefixes. Prefixes of 4, 8, 16, ... bytes are therefore counted
in turn, and extensions of a prefix below the threshold are pruned map-side, before the shuffle
(Beyer and Ramakrishnan, "Bottom-up computation of sparse and iceberg cubes"). A term is *complete* at the first level
whose prefix length exceeds its own. This avoids shuffling the long, rare strings that dominate a web vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from linemill.arguments import require_positive
from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    concat_ranges,
    lengths_to_row_indices,
    run_bounds,
    slice_batches,
    to_blobs,
    to_lists,
)
from linemill.llm.frames import checkpoint_and_cleanup
from linemill.llm.words import Words, hash_spans
from linemill.operators.joins import split_by_bloom_filter
from linemill.sources.parquet import read_table, write_table
from linemill.sources.workspace import scratch_folder

# Every non-letter ASCII character is a term separator.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalpha()
)

_FIRST_LEVEL_BYTES = 4
_SLICE_BYTES = 8 << 20
_PREFIX = ["lang", "prefix"]
_PREFIX_COUNTS_SCHEMA = "lang STRING, prefix BINARY, documents BIGINT, sources ARRAY<STRING>, counts ARRAY<BIGINT>, level INT"


def frequent_term_counts(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """Return per-source counts for terms that occur in at least ``min_documents`` documents of a ``lang``.

    Returns ``lang``, ``term`` and ``uses``, a list of ``source`` and ``count`` for the sources containing the term.
    A term is a run of letters and non-ASCII characters, with A-Z lowercased. Every row counts as a document, including
    duplicates. A null ``text``, ``lang`` or ``source`` is treated as empty, and other columns are ignored.
    """
    require_positive(min_documents=min_documents)
    spark = documents.sparkSession

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            counts
            for batch in slice_batches(batches, _SLICE_BYTES)
            for counts in _count_prefixes(batch)
        )

    texts = documents.selectExpr(
        "coalesce(lang, '') AS lang", "coalesce(source, '') AS source", "text"
    )
    with scratch_folder(spark, "prefixes") as scratch_dir:
        write_table(
            texts.mapInArrow(count_partition, _PREFIX_COUNTS_SCHEMA),
            scratch_dir,
            by=["level"],
        )
        prefix_counts = read_table(spark, scratch_dir, _PREFIX_COUNTS_SCHEMA)
        complete_terms = prefix_counts.limit(0)
        for level, candidates in enumerate(
            _prune_by_level(prefix_counts, min_documents)
        ):
            complete_terms = complete_terms.unionByName(
                candidates.where(length("prefix") < _level_bytes(level))
            )
        return checkpoint_and_cleanup(
            _aggregate_term_counts(complete_terms, min_documents)
        )


def _level_bytes(level: int) -> int:
    return _FIRST_LEVEL_BYTES << level


def _prune_by_level(
    prefix_counts: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield, for each level, the counts of prefixes that extend a frequent prefix from the previous level.

    Rows are selected with a Bloom filter. Its false positives fail the threshold later and are dropped then.
    """
    candidates = prefix_counts.where("level = 0")
    for level in count():
        yield candidates
        incomplete = candidates.where(length("prefix") == _level_bytes(level))
        doc_freqs = incomplete.groupBy(_PREFIX).agg(
            F.sum("documents").alias("documents")
        )
        frequent = checkpoint_and_cleanup(
            doc_freqs.where(col("documents") >= min_documents).selectExpr(
                "lang", "prefix AS parent"
            )
        )
        if frequent.isEmpty():
            return
        next_level = prefix_counts.where(f"level = {level + 1}").selectExpr(
            "*", f"left(prefix, {_level_bytes(level)}) AS parent"
        )
        candidates = split_by_bloom_filter(next_level, frequent, ["lang", "parent"])[
            0
        ].drop("parent")


def _aggregate_term_counts(complete_terms: DataFrame, min_documents: int) -> DataFrame:
    """Sum partial counts by source and by term in a single shuffle, keeping terms that meet ``min_documents``."""
    exploded = complete_terms.repartition(*_PREFIX).selectExpr(
        "*", "posexplode(sources) AS (at, source)"
    )
    source_aggs = (
        "sum(counts[at]) AS count",
        "sum(IF(at = 0, documents, 0)) AS documents",
    )
    by_source = exploded.groupBy(*_PREFIX, "source").agg(*map(expr, source_aggs))
    term_aggs = (
        "collect_list(struct(source, count)) AS uses",
        "sum(documents) AS documents",
    )
    terms = (
        by_source.groupBy(_PREFIX)
        .agg(*map(expr, term_aggs))
        .where(col("documents") >= min_documents)
    )
    return terms.selectExpr("lang", "string(prefix) AS term", "uses")


def _count_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the batch's prefix document frequencies for each level, with per-source counts for complete terms."""
    words = Words(batch["text"], SEPARATORS)
    langs = batch["lang"].dictionary_encode()
    sources = batch["source"].dictionary_encode()
    doc_indices = lengths_to_row_indices(words.counts)
    lang_salts = np.asarray(langs.indices).astype(np.uint64) * GOLDEN_GAMMA
    term_ids, word_indices = _factorize_hashes(words.hashes + lang_salts[doc_indices])
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]
    term_docs = doc_indices[word_indices]

    pair_terms, pair_sources, pair_counts = _count_pairs(
        term_ids, np.asarray(sources.indices)[doc_indices]
    )
    pair_bounds = np.searchsorted(pair_terms, np.arange(len(word_indices) + 1))
    posting_terms, posting_docs, _ = _count_pairs(term_ids, doc_indices)
    active_terms = np.arange(len(word_indices))
    prefix_ids = np.empty(len(word_indices), np.int64)
    for level in count():
        if not len(active_terms):
            return
        prefix_lengths = np.minimum(lengths, _level_bytes(level))
        hashes = hash_spans(
            words.data, starts[active_terms], (starts + prefix_lengths)[active_terms]
        )
        prefix_ids[active_terms], example_indices = _factorize_hashes(
            hashes + lang_salts[term_docs[active_terms]]
        )
        example_terms = active_terms[example_indices]
        source_counts = np.diff(pair_bounds)[example_terms] * (
            lengths[example_terms] < _level_bytes(level)
        )
        pair_indices = concat_ranges(pair_bounds[example_terms], source_counts)
        bounds = lengths_to_bounds(source_counts)
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(term_docs[example_terms]),
                "prefix": to_blobs(
                    words.data[
                        concat_ranges(
                            starts[example_terms], prefix_lengths[example_terms]
                        )
                    ],
                    lengths_to_bounds(prefix_lengths[example_terms]),
                ),
                "documents": np.bincount(
                    _count_pairs(prefix_ids[posting_terms], posting_docs)[0]
                ),
                "sources": to_lists(
                    sources.dictionary.take(pair_sources[pair_indices]), bounds
                ),
                "counts": to_lists(pair_counts[pair_indices], bounds),
                "level": np.full(len(example_terms), level, np.int32),
            }
        )
        is_active = lengths >= _level_bytes(level)
        active_terms = np.flatnonzero(is_active)
        posting_mask = is_active[posting_terms]
        posting_terms = posting_terms[posting_mask]
        posting_docs = posting_docs[posting_mask]


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each hash and the index of one occurrence of each distinct hash."""
    codes, distinct = pd.factorize(hashes)
    example_indices = np.empty(len(distinct), np.int64)
    example_indices[codes] = np.arange(len(codes))
    return codes, example_indices


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order, with their counts. Values must be below 2 ** 31."""
    pairs = np.sort(first << 32 | second)
    bounds = run_bounds(pairs)
    distinct = pairs[bounds[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(bounds)
