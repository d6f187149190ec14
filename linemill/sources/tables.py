"""Input tables for the named queries, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Lines from unsorted input files, and the listing of those files.
    "raw_lines": "file_id BIGINT, line_no BIGINT, value STRING",
    "input_files": "file_id BIGINT, path STRING, landed_at TIMESTAMP",
    # Other input files stored as binary blobs, and ordered lists of blobs to concatenate.
    "file_blobs": "blob_id BIGINT, landed_at TIMESTAMP, content BINARY",
    "concat_lists": "list_id BIGINT, list_pos BIGINT, blob_id BIGINT",
    # Lines from files (runs) submitted as presorted, to be merged.
    "run_lines": "merge_id BIGINT, run_no BIGINT, line_no BIGINT, value STRING",
    # Records sourced from a table rather than parsed from text.
    "typed_records": "shard_id BIGINT, number BIGINT, text STRING",
    # Files uploaded line by line. Lines arrive out of order and may be duplicated.
    "line_feed": (
        "upload_id BIGINT, line_no BIGINT, value STRING, is_last BOOLEAN, sent_at TIMESTAMP, received_at TIMESTAMP"
    ),
    # Corrections to raw_lines.
    "line_edits": "edit_id BIGINT, file_id BIGINT, line_no BIGINT, edit_kind STRING, value STRING, edited_at TIMESTAMP",
    # Job requests, with their settings as raw user input.
    "job_settings": (
        "job_id BIGINT, choice STRING, input_path STRING, output_path STRING, total_lines STRING, "
        "chunk_count STRING, max_chunk_size_bytes STRING, max_parallel_sorters STRING"
    ),
    # Key, range and prefix lookups.
    "lookups": "lookup_id BIGINT, lookup_kind STRING, number BIGINT, text STRING, end_number BIGINT, end_text STRING",
    # Key ranges to read from the sorted raw_lines.
    "key_ranges": "range_id BIGINT, number BIGINT, text STRING, end_number BIGINT, end_text STRING",
    # Vocabulary for generating random records.
    "sample_texts": "text_id BIGINT, text STRING, weight DOUBLE",
    # Columns exported from the warehouse.
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
    "part": "p_partkey BIGINT, p_name STRING",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
