"""A versioned, sorted text dataset that supports incrementally merging and withdrawing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linemill.arguments import PathLike
from linemill.jobs.sort import write_ranked, write_sorted
from linemill.operators.generation import expand_counts
from linemill.operators.joins import skew_aware_join
from linemill.operators.records import valid_records
from linemill.sources.filesystem import Location
from linemill.sources.parquet import read_table, write_table
from linemill.sources.text import read_output, scan_lines
from linemill.sources.versions import VersionStore
from linemill.sources.workspace import checkpoint


class SortedDataset:
    """Each version stores the sorted ``lines``, the ``files`` merged so far, and the line numbers of its ``new_lines``."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def merge(self, lines: DataFrame) -> bool:
        """Merge complete files (``file_id``, ``value``) not yet ingested; return whether a version was published.

        Existing records are read from the stored text and sort before equal new records. Readers see
        the previous version until the new one is complete.
        """
        next_version = self._versions.next_number()
        lines = lines.select("file_id", "value")
        if next_version == 0:
            with self._versions.publishing(next_version) as folder:
                write_sorted(valid_records(lines), folder / "lines")
                write_table(lines.select("file_id").distinct(), folder / "files")
            return True

        merged = self.merged_files()
        new_lines = skew_aware_join(lines, merged, ["file_id"], "anti")
        if new_lines.isEmpty():
            return False
        existing_lines = scan_lines(self._spark, self.text()).selectExpr(
            "value", "false AS is_new"
        )
        all_records = valid_records(
            existing_lines.unionByName(new_lines.selectExpr("value", "true AS is_new"))
        )
        with self._versions.publishing(next_version) as folder:
            ranked = write_ranked(all_records, folder / "lines", ties=["is_new"])
            write_table(ranked.filter("is_new").select("line_no"), folder / "new_lines")
            self._write_files(
                folder,
                merged.union(new_lines.select("file_id").distinct()),
                self.withdrawn_files(),
            )
        self._versions.forget_before(next_version - 1)
        return True

    def withdraw(self, lines: DataFrame) -> bool:
        """Remove the records of complete files (``file_id``, ``value``); return whether a version was published.

        Each input record removes one stored occurrence. Files that were never merged or are already withdrawn
        are ignored, and a withdrawn file is never merged again. A missing occurrence means the file has
        changed since it was merged, in which case ``ValueError`` is raised and nothing is published.
        """
        merged = self.merged_files()
        withdrawn = self.withdrawn_files()
        removals = skew_aware_join(
            lines.select("file_id", "value"),
            merged.exceptAll(withdrawn),
            ["file_id"],
            "semi",
        )
        if removals.isEmpty():
            return False
        existing_lines = scan_lines(self._spark, self.text()).selectExpr(
            "value", "1 AS copies"
        )
        count_deltas = valid_records(
            existing_lines.union(removals.selectExpr("value", "-1 AS copies"))
        )
        net_counts = checkpoint(
            count_deltas.groupBy("number", "text").agg(F.sum("copies").alias("copies"))
        )
        for record in net_counts.filter("copies < 0").take(1):
            raise ValueError(
                f"cannot withdraw more copies of '{record.number}. {record.text[:80]}' than are stored"
            )

        duplicates = expand_counts(
            net_counts.filter("copies > 1"), ["text", "number"], "copies"
        ).drop("position")
        next_version = self._versions.next_number()
        with self._versions.publishing(next_version) as folder:
            write_sorted(
                net_counts.filter("copies = 1").union(duplicates), folder / "lines"
            )
            self._write_files(
                folder, merged, withdrawn.union(removals.select("file_id").distinct())
            )
        self._versions.forget_before(next_version - 1)
        return True

    def _write_files(
        self, folder: Location, merged: DataFrame, withdrawn: DataFrame
    ) -> None:
        manifest = merged.join(
            withdrawn.withColumn("is_withdrawn", lit(True)), "file_id", "left"
        )
        write_table(manifest.hint("rebalance"), folder / "files")

    def text(self) -> Location:
        """Return the directory containing the latest version's sorted text."""
        return self._versions.latest() / "lines"

    def merged_files(self) -> DataFrame:
        return read_table(
            self._spark, self._versions.latest() / "files", "file_id BIGINT"
        )

    def withdrawn_files(self) -> DataFrame:
        files = read_table(
            self._spark,
            self._versions.latest() / "files",
            "file_id BIGINT, is_withdrawn BOOLEAN",
        )
        return files.filter("is_withdrawn").select("file_id")

    def read(self) -> DataFrame:
        """Return ``line_no``, ``value`` and ``is_new``, which flags lines the latest merge added to an existing dataset."""
        version_dir = self._versions.latest()
        lines = read_output(self._spark, version_dir / "lines")
        if not (version_dir / "new_lines").exists():
            return lines.selectExpr("*", "false AS is_new")
        new_lines = read_table(
            self._spark, version_dir / "new_lines", "line_no BIGINT"
        ).selectExpr("*", "true AS is_new")
        return lines.join(new_lines, "line_no", "left").fillna({"is_new": False})
