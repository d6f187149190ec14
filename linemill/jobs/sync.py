"""Incrementally sync a folder of sorted outputs with a changing folder of input files.

A manifest alongside the outputs stores a digest of each output's input lines. Before an output is modified, the
manifest marks it as dirty, so after an interruption at any point the next run redoes only what may be incomplete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike
from linemill.functions.lines import (
    EMPTY_SEQUENCE_DIGEST,
    checksum,
    is_valid,
    sequence_digest,
)
from linemill.jobs.sort import estimate_sort_tasks
from linemill.operators.records import format_records, valid_records
from linemill.operators.sorting import sort_records
from linemill.sources.commit import staging_in, swap_entries
from linemill.sources.files import decode_path_sql
from linemill.sources.filesystem import (
    OUTPUT_FILE_PATTERN,
    Location,
    validate_input_path,
    require_no_overlap,
)
from linemill.sources.listing import list_files
from linemill.sources.parquet import read_table, write_table
from linemill.sources.small_groups import are_many_and_small, write_small_groups
from linemill.sources.text import (
    TextFolder,
    replace_with_lines,
    logical_file_path_sql,
    write_empty_partitions,
)
from linemill.sources.versions import VersionStore
from linemill.sources.workspace import checkpoint, scratch_folder

MANIFEST = "_manifest"
# A dirty output has a null digest. If it was never completed, its metrics are null too.
_MANIFEST_SCHEMA = "file STRING, stamp BIGINT, digest STRING, line_count BIGINT, checksum DECIMAL(38, 0)"

_CHANGE_STATUS_EXPR = """CASE
    WHEN new_stamp IS NULL THEN 'removed' WHEN line_count IS NULL THEN 'added'
    WHEN new_digest = digest THEN 'unchanged' ELSE 'changed' END"""
# A missing output is rebuilt even if its input is unchanged.
_NEEDS_SORT = (
    "finding IN ('added', 'changed') OR finding = 'unchanged' AND folder IS NULL"
)
_IS_REMOVED = "finding = 'removed'"
_FILE_FROM_FOLDER_EXPR = decode_path_sql("substr(folder, length('file=') + 1)")


def sync_sorted_folder(
    spark: SparkSession,
    input_path: PathLike,
    output_path: PathLike,
    trust_times: bool = False,
) -> DataFrame:
    """Maintain a sorted output ``file=<relative path>`` for every input file, sorting only new and changed files.

    A subfolder of part files written by this library counts as one file. A file is unchanged if it has the same
    sequence of lines, regardless of line endings and modification time. With ``trust_times``, a file with the same
    size and modification time is assumed unchanged without being read.

    An output stays readable until its replacement is complete. The output of a deleted input is removed from the folder
    (:func:`~linemill.sources.commit.swap_entries`). Files that this job did not write are never modified; if an output
    that must be replaced contains one, this raises ``ValueError`` before any write.

    Returns every ``file`` from this run or the previous one with its ``finding``: ``added``, ``changed``, ``unchanged``
    or ``removed``. All but removed files have the ``line_count`` of their output and its ``checksum``, the sum of each
    line's position times its CRC-32.
    """
    output = require_no_overlap(spark, output_path, [input_path])
    source = validate_input_path(spark, input_path)
    output.make_folder()
    manifest_store = VersionStore(spark, output / MANIFEST)
    with scratch_folder(spark, "findings") as scratch:
        # Capture modification times before reading lines, so that a file modified in between is reread on the next run.
        state = checkpoint(
            _load_sync_state(
                source,
                output,
                manifest_store.read(_MANIFEST_SCHEMA, manifest_store.numbers()[-1:]),
            )
        )
        inputs = TextFolder(spark, source, join_parts=True)
        changes = _detect_changes(state, inputs, trust_times)
        write_table(changes, scratch)
        findings = read_table(spark, scratch, changes.schema.toDDL())

        pending_aggs = (
            f"{agg_expr} FILTER (WHERE is_due)"
            for agg_expr in ("count(*)", "sum(byte_count)", "min(foreign)")
        )
        pending_count, pending_bytes, unmanaged_file, removed_count = (
            findings.selectExpr(*pending_aggs, f"count_if({_IS_REMOVED})").first()
        )
        if unmanaged_file:
            raise ValueError(
                f"output path {output} holds {unmanaged_file}, which is not an earlier output"
            )
        metrics = findings.filter(f"NOT (is_due OR {_IS_REMOVED})").select(
            "file", "line_count", "checksum"
        )
        if pending_count or removed_count:
            mark_dirty_expr = f"IF(is_due OR {_IS_REMOVED}, NULL, digest) AS digest"
            _note(
                manifest_store,
                findings.selectExpr(
                    "file", "stamp", mark_dirty_expr, "line_count", "checksum"
                ),
            )
        if removed_count:
            _remove_outputs(output, findings.filter(_IS_REMOVED))
        if pending_count:
            _sort_pending_files(
                inputs, findings.filter("is_due"), output, pending_count, pending_bytes
            )
            metrics = metrics.union(
                _measure(output, findings.filter("is_due").select("file"))
            )
        file_statuses = findings.select("file", "finding", "new_stamp", "new_digest")
        report = checkpoint(file_statuses.join(metrics, "file", "left"))

    current_files = report.filter(f"NOT {_IS_REMOVED}").drop("finding")
    _note(
        manifest_store,
        current_files.withColumnsRenamed(
            {"new_stamp": "stamp", "new_digest": "digest"}
        ),
    )
    output.mark_complete()
    return report.select("file", "finding", "line_count", "checksum")


def _load_sync_state(
    source: Location, output: Location, manifest: DataFrame
) -> DataFrame:
    """Return each ``file`` with its manifest entry, its input size and ``new_stamp``, and its output ``folder``."""
    agg_exprs = (
        "bit_xor(xxhash64(file, byte_count, modified_at)) AS new_stamp",
        "sum(byte_count) AS byte_count",
    )
    inputs = (
        list_files(source)
        .groupBy(expr(f"{logical_file_path_sql('file')} AS whole"))
        .agg(*map(expr, agg_exprs))
    )
    unmanaged_file = expr("min(IF(is_own, NULL, path)) AS foreign")
    folders = (
        _list_output_files(output)
        .groupBy("folder")
        .agg(unmanaged_file)
        .selectExpr("*", f"{_FILE_FROM_FOLDER_EXPR} AS file")
    )
    return (
        inputs.withColumnRenamed("whole", "file")
        .join(manifest, "file", "full")
        .join(folders, "file", "left")
    )


def _list_output_files(output: Location) -> DataFrame:
    """List the ``path`` and ``folder`` of every file in the outputs, flagging library-managed files with ``is_own``."""
    files = list_files(output, hidden_too=True).filter("startswith(file, 'file=')")
    is_managed_expr = rf"file RLIKE r'(?s)\A(?:{OUTPUT_FILE_PATTERN})\z' AS is_own"
    return files.selectExpr(
        "file AS path", "substring_index(file, '/', 1) AS folder", is_managed_expr
    )


def _detect_changes(
    state: DataFrame, inputs: TextFolder, trust_times: bool
) -> DataFrame:
    """Add each input's ``new_digest``, ``records`` count, change status (``finding``) and needs-sort flag (``is_due``)."""
    can_skip_read = f"{trust_times} AND new_stamp <=> stamp AND digest IS NOT NULL AND folder IS NOT NULL"
    inputs_to_read = (
        inputs.narrowed(state.filter(f"NOT ({can_skip_read})"))
        if trust_times
        else inputs
    )
    agg_exprs = (
        f"{sequence_digest()} AS read_digest",
        f"count_if({is_valid('value')}) AS records",
    )
    return state.join(
        inputs_to_read.numbered_lines().groupBy("file").agg(*map(expr, agg_exprs)),
        "file",
        "left",
    ).selectExpr(
        "*",
        f"IF({can_skip_read}, digest, coalesce(read_digest, '{EMPTY_SEQUENCE_DIGEST}')) AS new_digest",
        f"{_CHANGE_STATUS_EXPR} AS finding",
        f"{_NEEDS_SORT} AS is_due",
    )


def _note(manifest_store: VersionStore, rows: DataFrame) -> None:
    version = manifest_store.next_number()
    manifest_store.write(rows.hint("rebalance"), version)
    manifest_store.forget_before(version)


def _sort_pending_files(
    inputs: TextFolder,
    pending_files: DataFrame,
    output: Location,
    file_count: int,
    byte_count: int,
) -> None:
    """Sort all pending files in one shuffle, replacing the old outputs once all the new ones are written."""
    records = valid_records(inputs.lines_of(pending_files))
    task_count = estimate_sort_tasks(output.spark, byte_count)
    empty_files = pending_files.filter("coalesce(records, 0) = 0").select("file")
    if are_many_and_small(file_count, byte_count, output):
        sorted_records = sort_records(
            records.unionByName(empty_files, allowMissingColumns=True),
            by=["file"],
            partitions=task_count,
        )
        with staging_in(output) as staging:
            staged_folders = (
                write_small_groups(format_records(sorted_records), staging, ["file"])
                .select("subfolder")
                .distinct()
            )
            replacement_expr = f"concat('{staging.name}/', subfolder) AS successor"
            swap_entries(
                staged_folders.selectExpr("subfolder AS entry", replacement_expr),
                output,
            )
    else:
        sorted_records = sort_records(records, by=["file"], partitions=task_count)
        replace_with_lines(
            format_records(sorted_records), output, by=["file"], keep_other_groups=True
        )
        write_empty_partitions(empty_files, output)


def _measure(output: Location, files: DataFrame) -> DataFrame:
    """Compute the ``line_count`` and ``checksum`` of the output written for each ``file``."""
    outputs = TextFolder(output.spark, output, join_parts=True)
    folders = outputs.files().toDF("folder").filter("startswith(folder, 'file=')")
    selected_folders = folders.selectExpr(
        "folder", f"{_FILE_FROM_FOLDER_EXPR} AS file"
    ).join(files, "file", "semi")
    lines = (
        outputs.narrowed(selected_folders.selectExpr("folder AS file"))
        .numbered_lines()
        .withColumnRenamed("file", "folder")
    )
    agg_exprs = (
        "count(*) AS line_count",
        f"{checksum('value', weight='line_no')} AS checksum",
    )
    return (
        selected_folders.join(
            lines.groupBy("folder").agg(*map(expr, agg_exprs)), "folder", "left"
        )
        .drop("folder")
        .fillna(0)
    )


def _remove_outputs(output: Location, removed_files: DataFrame) -> None:
    """Remove the output folders of deleted inputs. If a folder has unmanaged files, remove only the library's files."""
    shared_folders = removed_files.filter("foreign IS NOT NULL").select("folder")
    managed_files = (
        _list_output_files(output)
        .filter("is_own")
        .join(shared_folders, "folder", "semi")
        .select("path")
    )
    entries = (
        removed_files.filter("folder IS NOT NULL AND foreign IS NULL")
        .select("folder")
        .union(managed_files)
    )
    swap_entries(
        checkpoint(entries).selectExpr("folder AS entry", "string(NULL) AS successor"),
        output,
    )
