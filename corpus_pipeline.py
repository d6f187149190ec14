"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the directory of the corpus tables.
Every stage except the last returns the retained rows with the input schema. Null and empty texts pass
every stage, and empty input produces empty output. Texts are never truncated, and extra columns pass
through regardless of their names.

Line deduplication can mask near-duplicates and benchmark contamination. The two stages that follow it
therefore also check the *raw* text, from the documents table, of every row derived from a raw document.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct, when

from linemill.arguments import PathLike, require_path
from linemill.llm.decontamination import drop_contaminated, flag_contaminated
from linemill.llm.frames import (
    nest_documents,
    sparse_left_join,
    checkpoint_and_cleanup,
    text_digest,
)
from linemill.llm.jaccard import JaccardJoin
from linemill.llm.line_dedup import drop_repeated_lines
from linemill.llm.queries import packing_plan, toxicity_model
from linemill.llm.tables import table
from linemill.llm.toxicity import drop_toxic
from linemill.operators.joins import split_by_bloom_filter
from linemill.sources.filesystem import Location, validate_input_path
from linemill.sources.parquet import write_table
from linemill.sources.workspace import make_temp_path

_INPUT_TABLES = ("documents", "labels", "benchmark")
_DOCUMENT_KEY_COLUMNS = ["doc_id", "digest"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result. A score equal to the threshold is toxic.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each line, and drop documents that this leaves without words.

    If present, ``n_chars`` is recomputed where the text changed. Duplicate rows count as one document
    and get the same result. Ties on ``doc_id`` are broken by a hash of the text.
    """
    passthrough_struct = struct("*").withField("text", lit(""))
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct.alias("row"))
    )
    is_unchanged = col("lines_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (75% Jaccard similarity on 5-word shingles).

    Only ``docs`` are clustered, so a document dropped by an earlier stage cannot link others. Clustering runs on the
    raw texts first, then on the current texts of the remaining rows, which line removal may have made similar.
    Duplicate rows with at least one word are reduced to one row, as are rows in a cluster that tie on ``doc_id``.
    """
    raw_docs = table(spark, sf_dir, "documents")
    derived_keys = checkpoint_and_cleanup(_find_line_subset_docs(raw_docs, docs))
    originals = _filter_by_ids(raw_docs, derived_keys.select("doc_id"))
    members = checkpoint_and_cleanup(
        JaccardJoin(originals)
        .groups()
        .filter("component_size > 1")
        .join(derived_keys, "doc_id")
    )
    canonical_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
    return JaccardJoin(
        _exclude_documents(docs, members.join(canonical_ids, "doc_id", "anti"))
    ).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose raw or current text contains a passage from the benchmark in ``sf_dir``.

    Rows are evaluated independently, so duplicate rows get the same result and ties on ``doc_id`` do not matter.
    """
    raw_docs = table(spark, sf_dir, "documents")
    benchmark = table(spark, sf_dir, "benchmark")
    contaminated_ids = (
        flag_contaminated(raw_docs, benchmark).filter("contaminated").select("doc_id")
    )
    return drop_contaminated(
        _exclude_documents(
            docs,
            _find_line_subset_docs(raw_docs, docs).join(
                contaminated_ids, "doc_id", "semi"
            ),
        ),
        benchmark,
    )


def _find_line_subset_docs(raw_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``digest`` for texts in ``docs`` whose lines all occur in the raw text with the same ID."""
    line_hashes = expr(r"transform(split(text, '\n'), line -> xxhash64(line))")
    current_hashes = docs.select(
        "doc_id", text_digest(), line_hashes.alias("now")
    ).distinct()
    raw_hashes = raw_docs.select("doc_id", line_hashes.alias("before")).hint("merge")
    return (
        current_hashes.join(raw_hashes, "doc_id")
        .filter("size(array_except(now, before)) = 0")
        .select(_DOCUMENT_KEY_COLUMNS)
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids``. Most rows match, so only possible non-matches are shuffled."""
    excluded_ids = checkpoint_and_cleanup(
        docs.select("doc_id").join(ids, "doc_id", "anti")
    )
    maybe_excluded, matched = split_by_bloom_filter(
        docs.filter("doc_id IS NOT NULL"), excluded_ids, ["doc_id"]
    )
    return matched.unionByName(maybe_excluded.join(excluded_ids, "doc_id", "anti"))


def _exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    exclusion_flags = checkpoint_and_cleanup(
        excluded_keys.select(*_DOCUMENT_KEY_COLUMNS, lit(True).alias("is_gone"))
    )
    return (
        sparse_left_join(nest_documents(docs), exclusion_flags, _DOCUMENT_KEY_COLUMNS)
        .filter("is_gone IS NULL")
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens.

    Duplicate rows and rows that share a ``doc_id`` are each packed. Extra columns are dropped.
    """
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    return _run_stages(spark, sf_dir, Location(spark, make_temp_path(spark, "corpus")))


def run_resumably(spark: SparkSession, sf_dir: str, work_path: PathLike) -> DataFrame:
    """Like :func:`run`, but persist results under ``work_path`` and skip stages already completed there.

    The output directory is keyed by input file paths, sizes and timestamps, so changed input starts a new run.
    """
    inputs = [
        validate_input_path(spark, f"{sf_dir}/{name}.parquet") for name in _INPUT_TABLES
    ]
    input_hash = hashlib.sha256(
        " ".join(f"{path} {path.fingerprint()}" for path in inputs).encode()
    ).hexdigest()
    return _run_stages(
        spark,
        sf_dir,
        Location(spark, require_path(work_path, "work path"))
        / f"input-{input_hash[:16]}",
    )


def _run_stages(spark: SparkSession, sf_dir: str, folder: Location) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = folder / name
        if not output.is_complete():
            write_table(stage(spark, docs, sf_dir), output)
        docs = spark.read.parquet(output.pattern)
    return docs
