"""Sort a text dataset in place, ensuring that a complete copy of the data exists at all times."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linemill.arguments import PathLike, require_path
from linemill.jobs.sort import SortReport, sort_into
from linemill.operators.comparison import diff_datasets
from linemill.operators.records import valid_records
from linemill.sources.encoded import scan_decoded
from linemill.sources.filesystem import (
    MARKER_FILE_PATTERN,
    PART_PREFIX,
    Location,
    validate_input_path,
    validate_output_path,
)
from linemill.sources.listing import HIDDEN_PATH_PATTERN
from linemill.sources.text import copy_parts
from linemill.sources.workspace import ManagedFolder

_PUBLISHING_MARKER = "_PUBLISHING"
_DATA_OR_MARKER_PATTERN = f"(?!.*(?:{HIDDEN_PATH_PATTERN})).*|{MARKER_FILE_PATTERN}"
_TEMP_PART_PATTERN = f"_temporary/.*/{PART_PREFIX}-[^/]*"
_MAX_REPORTED_FILES = 10


def sort_in_place(spark: SparkSession, input_path: PathLike) -> SortReport:
    """Sort a dataset and write the result to the same path.

    The original files are kept until the sorted data is fully staged in the sibling ``.<name>.linemill-sorted``,
    and the staged copy is kept until it has been published to the input path. If publishing is interrupted, the
    next run first restores the path from the staged copy. It then sorts as usual, overwriting any leftover output.

    Unread data is never overwritten. Raises ``ValueError`` if the directory contains files that a scan skips, such
    as ``_notes.txt`` or an output under ``_backup``; only marker and checksum files may be discarded. Raises
    ``RuntimeError`` if a file is added or modified during the sort. In both cases the directory is left unchanged.
    """
    target = Location(spark, require_path(input_path, "input path"))
    staging_dir = target.parent / f".{target.name}.linemill-sorted"
    was_interrupted = (staging_dir / _PUBLISHING_MARKER).exists()
    allowed_pattern = (
        f"{_DATA_OR_MARKER_PATTERN}|{_TEMP_PART_PATTERN}"
        if was_interrupted
        else _DATA_OR_MARKER_PATTERN
    )
    if skipped_files := target.files_unlike(allowed_pattern, _MAX_REPORTED_FILES):
        raise ValueError(
            f"sorting {target} in place would lose files that are not read: {', '.join(skipped_files)}"
        )
    if was_interrupted:
        _restore(staging_dir, target)

    validate_output_path(spark, staging_dir, [target])
    initial_fingerprint = validate_input_path(spark, input_path).fingerprint()
    reports = []
    copy = ManagedFolder.written(
        spark,
        staging_dir,
        lambda folder: reports.append(sort_into(spark, [target], folder)),
    )
    if target.fingerprint() != initial_fingerprint:
        copy.remove()
        raise RuntimeError(
            f"{target} changed while it was being sorted, and was left as it is"
        )
    (copy / _PUBLISHING_MARKER).touch()
    _publish(copy, target)
    copy.remove()
    return reports[0]


def _publish(copy: Location, target: Location) -> None:
    copy_parts(copy, target)
    (copy / _PUBLISHING_MARKER).rename_to(copy / "_PUBLISHED")


def _restore(copy: Location, target: Location) -> None:
    if target.exists():
        current, staged = (
            valid_records(scan_decoded(copy.spark, [location]))
            for location in (target, copy)
        )
        if (
            not diff_datasets(current, staged)
            .filter("left_count > right_count")
            .isEmpty()
        ):
            raise RuntimeError(
                f"{target} has gained records since a stopped sort left {copy}; reconcile them first"
            )
    _publish(copy, target)
