"""Generate, clean, sort, merge and concatenate very large files of ``<number>. <text>`` lines on Spark."""

from linemill.jobs.concat import concat_files, concat_to_file
from linemill.jobs.encodings import sort_mixed_encodings
from linemill.jobs.generate import generate_file, generate_shards, generate_then_sort
from linemill.jobs.in_place import sort_in_place
from linemill.jobs.patch import apply_patch, make_patch
from linemill.jobs.resumable import generate_file_resumable, sort_file_resumable
from linemill.jobs.sort import (
    SortReport,
    merge_files,
    merge_sorted,
    sort_each_file,
    sort_file,
)
from linemill.jobs.sync import sync_sorted_folder
from linemill.jobs.verification import VerificationError, sort_and_verify, verify_sorted
from linemill.operators.generation import generate_records
from linemill.operators.records import (
    drop_malformed,
    format_records,
    parse_records,
    valid_records,
)
from linemill.operators.sorting import sort_records, sort_within_shards
from linemill.sources.text import read_output, scan_lines, write_lines

__all__ = [
    "SortReport",
    "VerificationError",
    "apply_patch",
    "concat_files",
    "concat_to_file",
    "drop_malformed",
    "format_records",
    "generate_file",
    "generate_file_resumable",
    "generate_records",
    "generate_shards",
    "generate_then_sort",
    "make_patch",
    "merge_files",
    "merge_sorted",
    "parse_records",
    "read_output",
    "scan_lines",
    "sort_file_resumable",
    "sort_mixed_encodings",
    "sync_sorted_folder",
    "valid_records",
    "verify_sorted",
    "write_lines",
]
