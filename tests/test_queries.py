"""Check every deterministic named query against its reference SQL in DuckDB."""

from __future__ import annotations

import re

import pytest

from linemill.plans import (
    auditing,
    delivery,
    generating,
    lines,
    merging,
    searching,
    syncing,
)
from linemill.session import temporary_settings
from tests.expected import assert_tables_equal, run_reference_sql
from tests.model import get_physical_plan

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

QUERIES = [
    (generating.generate_shards, generating.SHARD_SIZES_SQL),
    (merging.merge_sorted, merging.MERGED_RUNS_SQL),
    (merging.merge_mixed_sources, merging.MERGED_SOURCES_SQL),
    (merging.merge_new_files, merging.OLD_AND_NEW_LINES_SQL),
    (merging.withdraw_files, merging.REMAINING_LINES_SQL),
    (merging.upsert_line_edits, merging.SORTED_EDITED_LINES_SQL),
    (syncing.sync_sorted_folder, syncing.SYNCED_FILES_SQL),
    (syncing.patch_sorted_copy, syncing.PATCHED_LINES_SQL),
    (merging.compact_runs, merging.COMPACTED_FILES_SQL),
    (merging.run_overlap_groups, merging.OVERLAPPING_RUNS_SQL),
    (lines.scan_lines, lines.FILE_LINES_SQL),
    (lines.parse_records, lines.PARSED_LINES_SQL),
    (lines.drop_malformed, lines.VALID_RUN_LINES_SQL),
    (lines.format_records, lines.FORMATTED_RECORDS_SQL),
    (lines.write_lines, lines.WRITTEN_LINES_SQL),
    (lines.concat_files, lines.CONCATENATED_LISTS_SQL),
    (lines.normalize_files, lines.NORMALIZED_LINES_SQL),
    (lines.quarantine_malformed, lines.MALFORMED_LINES_SQL),
    (lines.load_records_table, lines.LOADED_DAYS_SQL),
    (lines.reshard_file, lines.RESHARDED_LINES_SQL),
    (delivery.split_sorted_evenly, delivery.EVEN_SHARDS_SQL),
    (delivery.split_sorted_by_size, delivery.SIZED_PIECES_SQL),
    (delivery.sparse_index, delivery.INDEX_ENTRIES_SQL),
    (delivery.read_key_range, delivery.LINES_IN_RANGES_SQL),
    (delivery.prefix_buckets, delivery.PREFIX_BUCKETS_SQL),
    (searching.lookup_records, searching.KEY_LOOKUPS_SQL),
    (searching.lookup_ranges, searching.RANGE_LOOKUPS_SQL),
    (searching.lookup_prefixes, searching.PREFIX_LOOKUPS_SQL),
    (searching.head_and_tail, searching.HEAD_AND_TAIL_SQL),
    (searching.percentile_records, searching.PERCENTILES_SQL),
    (searching.text_directory, searching.TEXT_BLOCKS_SQL),
    (auditing.validate_job_settings, auditing.JOB_STATUS_SQL),
    (auditing.check_sorted, auditing.RUN_ORDER_SQL),
    (auditing.presortedness_report, auditing.FILE_DISORDER_SQL),
    (auditing.file_quality_report, auditing.FILE_QUALITY_SQL),
    (auditing.encoding_report, auditing.FILE_ENCODINGS_SQL),
    (auditing.uniformity_report, auditing.FILE_UNIFORMITY_SQL),
    (auditing.diff_datasets, auditing.DIFFERING_RECORDS_SQL),
    (auditing.find_equal_files, auditing.DUPLICATE_FILES_SQL),
    (auditing.missing_line_ranges, auditing.MISSING_RANGES_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


@parametrize_queries
def test_matches_reference_sql_on_small_tables(spark, small_tables, query, sql):
    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": True,
            SHUFFLE_PARTITIONS_KEY: 2,
        },
    ):
        assert_tables_equal(
            query(spark, small_tables).toArrow(), run_reference_sql(sql, small_tables)
        )


@parametrize_queries
def test_matches_reference_sql_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_tables, no_broadcast, query, sql
):
    with temporary_settings(
        spark,
        {"spark.sql.session.timeZone": "Asia/Kathmandu", SHUFFLE_PARTITIONS_KEY: 5},
    ):
        result_df = query(spark, awkward_tables)
        assert_tables_equal(result_df.toArrow(), run_reference_sql(sql, awkward_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
