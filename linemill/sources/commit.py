"""Replace an output in a single write by staging the new data next to it and swapping the two by rename.

The old output is untouched until the swap, so it stays readable if the write fails. The library only deletes data
written by the current run. Any other replaced output is kept as a hidden backup whose name ends in
``linemill-replaced-<time>-<id>``, and its location is logged as a warning.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame

from linemill.sources.blobs import run_per_partition
from linemill.sources.filesystem import (
    NEW,
    REPLACED,
    Location,
    contains_data,
    is_written_by_current_run,
)
from linemill.sources.listing import TaskFolder
from linemill.sources.workspace import ManagedFolder, remove_owned_location

_log = logging.getLogger(__name__)


def _ticket() -> str:
    """Generate the commit ID used as the name suffix of a staged output and of the output it replaces."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _get_hidden_sibling(target: Location, suffix: str) -> Location:
    return target.parent / f".{target.name}.{suffix}"


@contextmanager
def replacing(target: Location) -> Iterator[Location]:
    """Like :func:`staged`, but skip the renames and write directly to the target if it contains no data."""
    finish_swap(target)
    with staged(target) if contains_data(target) else nullcontext(target) as folder:
        yield folder


@contextmanager
def staged(target: Location) -> Iterator[Location]:
    """Yield a staging folder for a complete output, which replaces the target if the block succeeds."""
    commit_id = _ticket()
    staging = ManagedFolder(target.spark, _get_hidden_sibling(target, NEW + commit_id))
    backup = _get_hidden_sibling(target, REPLACED + commit_id)
    try:
        yield staging
        if target.exists():
            target.rename_to(backup)
    except BaseException:
        if not backup.exists():
            staging.remove()
        raise
    staging.rename_to(target)
    _clean_up_replaced(backup)


def find_pending_replacement(target: Location) -> Location | None:
    """Return the complete staged output for a missing target if a swap was interrupted between its two renames."""
    if target.exists():
        return None
    commit_ids = (
        path.rpartition(NEW)[2]
        for path in reversed(_get_hidden_sibling(target, NEW).glob("*"))
    )
    return next(
        (
            _get_hidden_sibling(target, NEW + commit_id)
            for commit_id in commit_ids
            if _get_hidden_sibling(target, REPLACED + commit_id).exists()
        ),
        None,
    )


def finish_swap(target: Location) -> None:
    """Complete an interrupted swap if :func:`find_pending_replacement` finds a staged output."""
    if replacement := find_pending_replacement(target):
        replacement.rename_to(target)


def _clean_up_replaced(backup: Location) -> None:
    if is_written_by_current_run(backup):
        remove_owned_location(backup)
    elif backup.exists():
        _log.warning(
            "what was replaced is kept at %s; remove it when you no longer need it",
            backup,
        )


@contextmanager
def staging_in(folder: Location) -> Iterator[Location]:
    """Yield a temporary hidden staging folder whose entries can be renamed into ``folder``."""
    staging = ManagedFolder(folder.spark, folder / f".{NEW}{_ticket()}")
    try:
        yield staging
    finally:
        staging.remove()


def swap_entries(entries_df: DataFrame, folder: Location) -> None:
    """Replace only the given files or subfolders of a folder, running the renames on the executors.

    Each row holds the relative paths of an ``entry`` and its fully written replacement, ``successor`` (null to remove
    the entry). A file overwrites a file directly. Otherwise the entry is first moved to a backup, as in :func:`replacing`.
    """
    task_folder = TaskFolder.at(folder)
    backup_name = f".{REPLACED}{_ticket()}"

    def swap(batches: Iterable[pa.RecordBatch]) -> None:
        file_system, root = task_folder.open()

        def get_file_type(name: str) -> FileType:
            return file_system.get_file_info(f"{root}/{name}").type

        def move(name: str, new_name: str) -> None:
            file_system.create_dir(f"{root}/{new_name}".rpartition("/")[0])
            file_system.move(f"{root}/{name}", f"{root}/{new_name}")

        for entry, replacement in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            old_type = get_file_type(entry)
            new_type = replacement and get_file_type(replacement)
            # A missing replacement was already moved by a previous attempt of this task.
            if new_type != FileType.NotFound:
                if (
                    old_type != FileType.NotFound
                    and not old_type == new_type == FileType.File
                ):
                    move(entry, f"{backup_name}/{entry}")
                if replacement:
                    move(replacement, entry)

    num_partitions = folder.spark.sparkContext.defaultParallelism
    run_per_partition(
        entries_df.select("entry", "successor").repartition(num_partitions, "entry"),
        swap,
    )
    _clean_up_replaced(folder / backup_name)
