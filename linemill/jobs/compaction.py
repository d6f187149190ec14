"""Compact the runs of many merges in persisted rounds with bounded fan-in.

``write_sorted_groups`` can sort them all in a single shuffle. Use this job when the intermediate
files are needed, or when a long compaction must be resumable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike, require_path
from linemill.functions.lines import canonical_line
from linemill.functions.ordering import key_to_text, record_key
from linemill.jobs.sort import write_sorted_groups
from linemill.operators.joins import skew_aware_join
from linemill.operators.positions import with_preceding_aggregate
from linemill.operators.records import RECORD_SCHEMA, valid_records
from linemill.operators.sorting import sort_records, sort_rows
from linemill.sources.filesystem import Location
from linemill.sources.parquet import read_table, write_table
from linemill.sources.versions import VersionStore

# ``file_count`` is the number of files in the merge at that round; the merge is complete when it reaches 1.
_FILE_COLUMNS = ("merge_id", "file_no", "file_count")
_FILE_SCHEMA = "merge_id BIGINT, file_no BIGINT, file_count BIGINT"
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, input_count BIGINT, record_count BIGINT, least_line STRING, greatest_line STRING"


class Compaction:
    """A resumable compaction of one set of runs, with all state and output under one path.

    ``rounds`` has one version per round: the ``records`` of its files, sorted by merge, file and
    record, and a ``manifest`` of those files. ``merged`` contains each merge's final file as text.
    """

    def __init__(self, spark: SparkSession, path: PathLike, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in!r}")
        root = Location(spark, require_path(path, "output path"))
        self._spark = spark
        self._fan_in = fan_in
        self._run_listing = root / "runs"
        self._rounds = VersionStore(spark, root / "rounds")
        self.merged = root / "merged"

    def run(self, lines: DataFrame, stop_after: int | None = None) -> bool:
        """Resume from the last complete round for up to ``stop_after`` rounds; return whether all output is published.

        ``lines`` has ``merge_id``, ``run_no`` and ``value``. Only the first round reads it.
        """
        rounds_run = 0
        round_no = max(self._rounds.numbers(), default=0)
        while (
            round_no == 0
            or not self._manifest(round_no).filter("file_count > 1").isEmpty()
        ):
            if rounds_run == stop_after:
                return False
            files, records = (
                self._unfinished(round_no) if round_no else self._numbered_runs(lines)
            )
            round_no, rounds_run = round_no + 1, rounds_run + 1
            self._merge_round(round_no, files, records)
        if not self.merged.is_complete():
            final_records = (
                self._records(version).filter("file_count = 1")
                for version in range(1, round_no + 1)
            )
            write_sorted_groups(
                reduce(DataFrame.unionByName, final_records), self.merged, "merge_id"
            )
        return True

    def manifest(self) -> DataFrame:
        """Return the round, input and record counts, and first and last line of every file written so far."""
        manifests = (
            self._manifest(round_no).selectExpr(
                "merge_id",
                f"{round_no}L AS round_no",
                "* EXCEPT (merge_id, file_count)",
            )
            for round_no in self._rounds.numbers()
        )
        return reduce(DataFrame.unionByName, manifests)

    def _records(self, round_no: int) -> DataFrame:
        return read_table(
            self._spark,
            self._rounds.folder(round_no) / "records",
            f"{_FILE_SCHEMA}, {RECORD_SCHEMA}",
        )

    def _manifest(self, round_no: int) -> DataFrame:
        return read_table(
            self._spark, self._rounds.folder(round_no) / "manifest", _MANIFEST_SCHEMA
        )

    def _unfinished(self, round_no: int) -> tuple[DataFrame, DataFrame]:
        return self._manifest(round_no).filter("file_count > 1"), self._records(
            round_no
        ).filter("file_count > 1")

    def _numbered_runs(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        key_columns = ["merge_id", "run_no"]
        runs = with_preceding_aggregate(
            sort_rows(lines.select(key_columns).distinct(), key_columns),
            "file_no",
            "sum",
            "1",
            ["merge_id"],
        )
        counts = runs.groupBy("merge_id").agg(expr("count(*) AS file_count"))
        write_table(skew_aware_join(runs, counts, ["merge_id"]), self._run_listing)
        files = read_table(
            self._spark, self._run_listing, f"{_FILE_SCHEMA}, run_no BIGINT"
        )
        return files, valid_records(
            skew_aware_join(lines.select(*key_columns, "value"), files, key_columns)
        )

    def _merge_round(self, round_no: int, files: DataFrame, records: DataFrame) -> None:
        target_file_exprs = [
            "merge_id",
            f"file_no DIV {self._fan_in} AS file_no",
            f"(file_count - 1) DIV {self._fan_in} + 1 AS file_count",
        ]
        with self._rounds.publishing(round_no) as round_dir:
            merged = sort_records(
                records.selectExpr(*target_file_exprs, "number", "text"),
                by=["merge_id", "file_no"],
            )
            write_table(merged, round_dir / "records")
            inputs = files.selectExpr(*target_file_exprs, "true AS is_input")
            record_keys = self._records(round_no).selectExpr(
                *_FILE_COLUMNS, f"{record_key()} AS record"
            )
            agg_exprs = [
                "count(is_input) AS input_count",
                "count(record) AS record_count",
                f"{canonical_line('min(record).number', key_to_text('min(record).key'))} AS least_line",
                f"{canonical_line('max(record).number', key_to_text('max(record).key'))} AS greatest_line",
            ]
            combined = inputs.unionByName(record_keys, allowMissingColumns=True)
            write_table(
                combined.groupBy(*_FILE_COLUMNS).agg(*map(expr, agg_exprs)),
                round_dir / "manifest",
            )
