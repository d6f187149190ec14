"""Corpus tables used by the named queries, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    # Test items that must not leak into training data.
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    # Has vec_id and embedding columns. The schema is inferred to preserve the stored precision.
    "embeddings": None,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS[name])
