"""Incrementally maintain a sorted dataset of all text files in a landing directory."""

from __future__ import annotations

from bisect import bisect_right
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linemill.arguments import PathLike, require_positive
from linemill.functions.ordering import record_order
from linemill.jobs.sort import estimate_sort_tasks, write_sorted_groups
from linemill.operators.bisection import (
    MIN_RECORD_NUMBER,
    RECORD_BYTES,
    sample_key_bounds,
    with_key_range,
)
from linemill.operators.records import format_records, valid_records
from linemill.sources.filesystem import Location
from linemill.sources.text import scan_many, scan_numbered, write_lines
from linemill.sources.versions import VersionStore
from linemill.streaming.inbox import DEFAULT_BATCH_BYTES
from linemill.streaming.job import StreamingJob

_MANIFEST = "lines/_parts.json"
_MIN_KEY = (MIN_RECORD_NUMBER, "")
_MAX_NEW_PARTS = 4096


class _Part(NamedTuple):
    """A range partition and its storage location. Covers keys from ``start`` up to the next partition's start."""

    start: tuple[int, str]
    version: int
    key_range: int


class FolderSorter(StreamingJob):
    """Stages each batch's valid lines as a run and merges the runs into the sorted dataset once caught up.

    A batch of at least ``backlog_bytes`` indicates a backlog, so publishing is deferred.
    The dataset consists of range partitions of about ``part_bytes`` each. Publishing rewrites only the
    partitions that receive new records, then writes a new manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        backlog_bytes: int = DEFAULT_BATCH_BYTES // 2,
        part_bytes: int = 1 << 30,
    ):
        super().__init__(spark, path)
        require_positive(backlog_bytes=backlog_bytes, part_bytes=part_bytes)
        self._backlog_bytes = backlog_bytes
        self._part_bytes = part_bytes
        self._runs = VersionStore(spark, self.root / "runs")
        self._sorted = VersionStore(spark, self.root / "sorted")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. A large batch that ends a backlog is published with the next batch or by :meth:`catch_up`."""
        return self._start(
            lines_df.writeStream.foreachBatch(self._take_batch), interval
        )

    def catch_up(self, lines_df: DataFrame) -> None:
        """Process and publish all available input."""
        self.start(lines_df).awaitTermination()
        self._publish()

    def sorted_parts(self) -> list[Location]:
        """Return the partition directories of the latest committed version, in key order."""
        return [self._folder(part) for part in self._manifest()[1]]

    def sorted_lines(self) -> DataFrame:
        """Return ``line_no`` and ``value`` from the latest version. The result is empty until the first file arrives."""
        return scan_numbered(self.spark, self.sorted_parts(), through=True).drop(
            "source_idx"
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_dir = self._runs.folder(batch_id)
        if batch_id >= self._manifest()[0]:
            if not run_dir.is_complete():
                with self._runs.publishing(batch_id):
                    write_lines(format_records(valid_records(batch_df)), run_dir)
            if run_dir.extent().byte_count < self._backlog_bytes:
                self._publish()

    def _manifest(self) -> tuple[int, list[_Part]]:
        """Read the merged batch count and partition list from the latest manifest."""
        if not self._sorted.numbers():
            return 0, []
        batch_count, parts = (self._sorted.latest() / _MANIFEST).read_json()
        return batch_count, [
            _Part(tuple(start), *location_fields) for start, *location_fields in parts
        ]

    def _folder(self, part: _Part) -> Location:
        return self._sorted.folder(part.version) / f"lines/key_range={part.key_range}"

    def _publish(self) -> None:
        batch_count, parts = self._manifest()
        pending_ids = [
            batch_id for batch_id in self._runs.numbers() if batch_id >= batch_count
        ]
        if not pending_ids:
            return
        run_dirs = [self._runs.folder(batch_id) for batch_id in pending_ids]
        version = self._sorted.next_number()
        affected_parts = self._touched(parts, run_dirs)
        with self._sorted.publishing(version) as version_dir:
            merged_parts = self._merge(run_dirs, parts, affected_parts, version)
            new_parts = sorted(
                (set(parts) - affected_parts) | merged_parts,
                key=lambda part: record_order(part.start),
            )
            (version_dir / _MANIFEST).write_json([pending_ids[-1] + 1, new_parts])
        self._runs.forget(pending_ids)
        # Retain versions referenced by the previous manifest for in-flight readers.
        self._sorted.forget(
            set(range(version - 1)) - {part.version for part in (*parts, *new_parts)}
        )

    def _touched(self, parts: list[_Part], run_dirs: list[Location]) -> set[_Part]:
        if len(parts) < 2:
            return set(parts)
        ranged_df = with_key_range(
            valid_records(scan_many(self.spark, run_dirs)),
            [part.start for part in parts[1:]],
        )
        return {
            parts[key_range]
            for (key_range,) in ranged_df.select("key_range").distinct().collect()
        }

    def _merge(
        self,
        run_dirs: list[Location],
        parts: list[_Part],
        affected_parts: set[_Part],
        version: int,
    ) -> set[_Part]:
        """Sort the runs and affected partitions into new partitions that do not overlap any unaffected partition."""
        sources = [*run_dirs, *map(self._folder, affected_parts)]
        records_df = valid_records(scan_many(self.spark, sources))
        byte_count = sum(source.extent().byte_count for source in sources)
        part_count = min(_MAX_NEW_PARTS, byte_count // self._part_bytes + 1)

        old_bounds = [record_order(part.start) for part in parts[1:]]
        candidate_bounds = [
            _MIN_KEY,
            *sample_key_bounds(records_df, part_count, byte_count, RECORD_BYTES),
        ]
        bounds = {
            key
            for key in candidate_bounds
            if not parts
            or parts[bisect_right(old_bounds, record_order(key))] in affected_parts
        }
        bounds |= {
            part.start
            for previous, part in pairwise(parts)
            if part in affected_parts and previous not in affected_parts
        }
        sorted_bounds = sorted(bounds, key=record_order)

        output_dir = self._sorted.folder(version) / "lines"
        num_tasks = estimate_sort_tasks(self.spark, byte_count)
        write_sorted_groups(
            with_key_range(records_df, sorted_bounds[1:]),
            output_dir,
            "key_range",
            num_tasks,
        )
        candidate_parts = (
            _Part(start, version, key_range)
            for key_range, start in enumerate(sorted_bounds)
        )
        return {part for part in candidate_parts if self._folder(part).exists()}
