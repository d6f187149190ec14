"""Long-running jobs that can resume after an interruption without losing completed work.

Both jobs build their output piece by piece in ``<output>.partial`` and rename that folder when the last
piece is complete. The output path therefore never exposes partial data, pieces completed by an interrupted
run are reused, and a partially written piece is overwritten. An output created with different arguments
is never replaced; that raises ``FileExistsError``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from linemill.arguments import PathLike, require_positive
from linemill.functions.draws import DEFAULT_SEED
from linemill.functions.shards import DEFAULT_SHARDS, shard_span
from linemill.jobs.sort import estimate_sort_tasks
from linemill.operators.bisection import RECORD_BYTES, sample_key_bounds, with_key_range
from linemill.operators.generation import generate_random_lines, generate_row_ids
from linemill.operators.records import format_records, valid_records
from linemill.operators.sorting import sort_records
from linemill.sources.encoded import scan_decoded
from linemill.sources.files import make_overwrite_writer
from linemill.sources.filesystem import (
    Location,
    validate_input_path,
    validate_output_path,
    require_no_overlap,
)
from linemill.sources.text import replace_with_lines, scan_many
from linemill.sources.workspace import checkpoint

DEFAULT_RANGES = 16

_JOB_METADATA_FILE = "_job.json"
_ATTEMPT_MARKER = "_ATTEMPT_"


def _piece_location(folder: Location, kind: str, number: int) -> Location:
    return folder / f"{kind}={number:010d}"


def finished_pieces(spark: SparkSession, path: PathLike) -> dict[int, int]:
    """Map each completed shard or key range of an output to the 1-based number of the attempt that wrote it."""
    markers = (
        marker.rsplit("/", 2)
        for marker in Location(spark, path).glob(f"/*=*/{_ATTEMPT_MARKER}*")
    )
    return {
        int(piece.partition("=")[2]): int(name.removeprefix(_ATTEMPT_MARKER))
        for _, piece, name in markers
    }


class _Attempt:
    """A single run of a resumable job. The first attempt persists the ``plan``, and later attempts reload it."""

    def __init__(
        self,
        output: Location,
        kind: str,
        arguments: dict[str, Any],
        make_plan: Callable[[], Any],
    ):
        self._output = output
        self._kind = kind
        self._folder = (
            output if output.exists() else Location(output.spark, f"{output}.partial")
        )
        metadata_file = self._folder / _JOB_METADATA_FILE
        if not metadata_file.exists() and not output.exists():
            validate_output_path(output.spark, self._folder)
            metadata_file.write_json({"arguments": arguments, "plan": make_plan()})
        metadata = metadata_file.read_json() if metadata_file.exists() else {}
        if metadata.get("arguments") != arguments:
            raise FileExistsError(
                f"{self._folder} was made from other arguments or other input"
            )
        self.plan = metadata["plan"]
        self._finished = finished_pieces(output.spark, self._folder)
        self._number = max(self._finished.values(), default=0) + 1

    def missing(self, piece_count: int) -> list[int]:
        return [piece for piece in range(piece_count) if piece not in self._finished]

    def folder(self, piece: int) -> Location:
        return _piece_location(self._folder, self._kind, piece)

    def mark_finished(self, piece: int) -> None:
        (self.folder(piece) / f"{_ATTEMPT_MARKER}{self._number}").touch()
        self._finished[piece] = self._number

    def publish_if_whole(self, piece_count: int) -> bool:
        if self.missing(piece_count):
            return False
        if not self._output.exists():
            self._folder.rename_to(self._output)
        self._output.mark_complete()
        return True


def generate_file_resumable(
    spark: SparkSession,
    output_path: PathLike,
    total: int,
    shards: int = DEFAULT_SHARDS,
    seed: int = DEFAULT_SEED,
    stop_after: int | None = None,
) -> bool:
    """Write the same lines as ``generate_file`` one shard at a time, skipping completed shards.

    ``stop_after`` limits the number of shards this attempt writes. Returns whether the output is published.
    """
    require_positive(total=total, shards=shards)
    arguments = {"total": total, "shards": shards, "seed": seed}
    attempt = _Attempt(
        validate_output_path(spark, output_path),
        "shard",
        arguments,
        lambda: min(total, shards),
    )
    for shard in attempt.missing(attempt.plan)[:stop_after]:
        positions = generate_row_ids(
            spark, shard_span(shard, total, shards), "position"
        )
        replace_with_lines(
            generate_random_lines(positions, total, shards, seed),
            validate_output_path(spark, attempt.folder(shard)),
        )
        attempt.mark_finished(shard)
    return attempt.publish_if_whole(attempt.plan)


def sort_file_resumable(
    spark: SparkSession,
    input_path: PathLike,
    output_path: PathLike,
    ranges: int = DEFAULT_RANGES,
    stop_after: int | None = None,
) -> bool:
    """Sort like ``sort_file``, one key range at a time, skipping completed ranges.

    The first attempt reads the input once and stages each range's unsorted records in the folder of the *next* range.
    Each range can then be written directly to its own folder, overwriting records that are no longer needed, while its
    own staged records survive until it completes. The last range has no successor, so it alone is checkpointed.

    Raises ``FileExistsError`` if the input files have changed since the first attempt. ``stop_after`` limits the
    number of ranges this attempt sorts. Returns whether the output is published.
    """
    require_positive(ranges=ranges)
    output = validate_output_path(spark, output_path, [input_path])
    source = validate_input_path(spark, input_path)
    staging = require_no_overlap(spark, f"{output}.partial", [source])
    records = valid_records(scan_decoded(spark, [source]))
    byte_count = source.extent().byte_count

    def get_bucket_location(key_range: int) -> Location:
        return (
            _piece_location(staging, "range", min(key_range + 1, ranges - 1))
            / f"unsorted={key_range}"
        )

    def stage_range_buckets() -> dict[str, list]:
        bounds = sample_key_bounds(records, ranges, byte_count, RECORD_BYTES)
        staging_range_expr = (
            f"lpad(least(key_range + 1, {ranges - 1}), 10, '0') AS range"
        )
        bucketed_lines = format_records(with_key_range(records, bounds)).selectExpr(
            staging_range_expr, "key_range AS unsorted", "value"
        )
        writer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        make_overwrite_writer(bucketed_lines, ["range", "unsorted"]).options(
            **writer_options
        ).text(staging.path)
        return {
            "bounds": bounds,
            "buckets": [get_bucket_location(i).fingerprint() for i in range(ranges)],
        }

    arguments = {"input": source.path, "files": source.fingerprint(), "ranges": ranges}
    attempt = _Attempt(output, "range", arguments, stage_range_buckets)
    for key_range in attempt.missing(ranges)[:stop_after]:
        bucket = get_bucket_location(key_range)
        folder = validate_output_path(spark, attempt.folder(key_range))
        if bucket.fingerprint() == attempt.plan["buckets"][key_range]:
            unsorted_records = valid_records(
                scan_many(spark, [bucket] if bucket.exists() else [])
            )
        else:
            # Fall back to the input: the bucket is corrupt, or an attempt was interrupted while overwriting it.
            unsorted_records = with_key_range(records, attempt.plan["bounds"]).filter(
                f"key_range = {key_range}"
            )
        sorted_records = sort_records(
            unsorted_records.select("number", "text"),
            partitions=estimate_sort_tasks(spark, byte_count // ranges),
        )
        lines = format_records(sorted_records)
        replace_with_lines(
            checkpoint(lines) if bucket.overlaps(folder) else lines, folder
        )
        attempt.mark_finished(key_range)
    return attempt.publish_if_whole(ranges)
