"""Named queries that run the corpus operators with production settings on the tables in a data directory.

Each query takes a SparkSession and the directory, and returns a summary of its operator's full output.
Queries that can be expressed in SQL have an equivalent DuckDB statement in an adjacent constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from linemill.llm import toxicity
from linemill.llm.conversation_trie import ConversationTrie
from linemill.llm.decontamination import flag_contaminated
from linemill.llm.jaccard import JaccardJoin
from linemill.llm.language_id import fit_languages, identify_languages
from linemill.llm.line_dedup import drop_repeated_lines
from linemill.llm.lm_scoring import fit_language_model, score_documents
from linemill.llm.neighbours import HilbertIndex
from linemill.llm.packing import pack_pieces
from linemill.llm.passage_dedup import remove_repeated_passages
from linemill.llm.sharding import ShardTree, assign_shards
from linemill.llm.source_audit import SourceAudit
from linemill.llm.tables import table
from linemill.llm.tokenizing import tokenize_into_chunks
from linemill.operators.sorting import sort_rows

SEQUENCE_TOKENS = 2048

SHARDS = ShardTree.regular(regions=2, racks=2, shards=4)
GROWN_SHARDS = SHARDS.with_shard("region-2", "rack-0", 16)

# DuckDB subquery that splits each document into words.
_WORDS = rf"""(
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents)"""


def _crc32(col_name: str) -> Column:
    return crc32(coalesce(col_name, lit("")).cast("binary"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training for model evaluation."""
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
    ).alias("held_out")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its connected component at Jaccard similarity >= 0.75."""
    return JaccardJoin(table(spark, data_dir, "documents")).groups()


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM {_WORDS} WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
        GROUP BY source, target, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
        min(other) AS component_id, count(*) AS component_size
    FROM reached GROUP BY doc_id"""


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (of 16) and slot, plus its shard after a 17th is added in a new region.

    ``size`` is the text length in UTF-8 bytes plus one. Null text is treated as empty.
    """
    summary_df = table(spark, data_dir, "documents").select(
        "doc_id",
        expr("coalesce(octet_length(text), 0) + 1L AS size"),
        _crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(summary_df, SHARDS).withColumn(
        "grown_shard", GROWN_SHARDS.shard_of("doc_id")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and count the removals per document.

    Lines under eight words are removed only on an exact match. ``lines_spared`` counts the near-duplicates this keeps.
    """
    return drop_repeated_lines(
        table(spark, data_dir, "documents").select("doc_id", "text"), count_spared=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the 6/7 that are not ``held_out``."""
    documents = table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    scores_df = score_documents(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return scores_df.select("doc_id", held_out, *scores_df.columns[1:])


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token IDs."""
    chunks_df = tokenize_into_chunks(documents, SEQUENCE_TOKENS)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is ``contaminated`` by the benchmark, with the matching ``item_ids``."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(documents, table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labelled documents."""
    train_labels_df = table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, its ``predicted`` label, and whether its label was ``held_out``."""
    scored_df = toxicity.score_toxicity(
        table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(3, 1), col("toxicity").alias("score"), predicted
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the three quarters that are not ``held_out``."""
    documents = table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    return identify_languages(
        documents.drop("lang"), fit_languages(documents.filter("NOT held_out"))
    ).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours, among all other vectors, for each ``vec_id`` divisible by 50."""
    return HilbertIndex(table(spark, data_dir, "embeddings"), k=5).nearest(
        col("vec_id") % 50 == 0
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a hash of the remainder."""
    return remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (bytes, run) -> bytes + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def trie_report(trie: ConversationTrie) -> DataFrame:
    """Return per-node counts and ``ends_sha256``, a hash of the IDs of the conversations that end at the node."""
    node_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    hashed_df = trie.nodes().join(
        _hash_members(trie.endings()).hint("merge"), "beginning", "left"
    )
    return hashed_df.selectExpr(
        *node_cols, "coalesce(sha256, sha2('', 256)) AS ends_sha256"
    )


def _hash_members(endings_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's conversation IDs, sorted ascending and joined with commas.

    The IDs are sorted and serialized in parallel, in chunks of bounded size. The hash cannot be computed from
    partial results, so it is the only step that processes a node's chunks sequentially.
    """

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_node_hashes() -> Iterator[dict]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for node_key, chunks in groupby(rows, lambda row: row["beginning"]):
                digest = hashlib.sha256(next(chunks)["ids"].encode())
                for chunk in chunks:
                    digest.update(f",{chunk['ids']}".encode())
                yield {"beginning": node_key, "sha256": digest.hexdigest()}

        return (
            pa.RecordBatch.from_pylist(list(records))
            for records in batched(iter_node_hashes(), 10_000)
        )

    sorted_df = sort_rows(endings_df, ["beginning", "conv_id"])
    chunked_df = sorted_df.selectExpr(
        "*", "monotonically_increasing_id() >> 12 AS piece"
    )
    joined_ids = expr(
        "array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',') AS ids"
    )
    serialized_df = chunked_df.groupBy("beginning", "piece").agg(joined_ids)
    partitioned_df = serialized_df.repartition("beginning").sortWithinPartitions(
        "beginning", "piece"
    )
    return partitioned_df.mapInArrow(
        hash_chunks, "beginning STRUCT<high: BIGINT, low: BIGINT>, sha256 STRING"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, return source divergences (``pair``) and each source's top 200 overrepresented terms (``term``)."""
    audit = SourceAudit(table(spark, data_dir, "documents"))
    pairs_df, terms_df = (
        report_df.selectExpr(
            "lang", "source", f"'{part}' AS part", "item", "value", "rank"
        )
        for part, report_df in {
            "pair": audit.divergences(),
            "term": audit.marked_terms(),
        }.items()
    )
    return pairs_df.union(terms_df)


SOURCE_DIVERGENCE_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents),
    uses AS MATERIALIZED (
        SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts),
    kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
    sources AS (SELECT DISTINCT lang, source FROM texts),
    shares AS MATERIALIZED (
        SELECT lang, source, term, used,
            1 + 1000000000::HUGEINT * (coalesce(used, 0) + 1) // sum(coalesce(used, 0) + 1) OVER own AS p,
            1 + 1000000000::HUGEINT * (in_lang + 1) // sum(in_lang + 1) OVER own AS q
        FROM sources JOIN kept USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
        WINDOW own AS (PARTITION BY lang, source)),
    sums AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
        FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN sums USING (lang, source, item) WHERE source != item
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q)
    SELECT * REPLACE (value::BIGINT AS value),
        (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INT AS rank
    FROM items QUALIFY part = 'pair' OR rank <= 200"""
