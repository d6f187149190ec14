"""A persistent table of input lines that handles late-arriving and duplicate edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike, require_path
from linemill.jobs.sort import write_sorted
from linemill.operators.records import valid_records
from linemill.sources.append_table import AppendTable
from linemill.sources.filesystem import Location
from linemill.sources.keyed_table import KeyedTable, keep_latest_per_key
from linemill.sources.tables import SCHEMAS
from linemill.sources.versions import VersionStore

_KEY = ("file_id", "line_no")
_ROW_SCHEMA = "file_id BIGINT, line_no BIGINT, value STRING, edit_id BIGINT, edited_at TIMESTAMP, deleted BOOLEAN"
_IS_VALID_EDIT = (
    "coalesce(edit_kind IN ('put', 'delete'), false) AND edited_at IS NOT NULL"
)


class LineTable:
    """A table of lines keyed by ``file_id`` and ``line_no``, with a sorted text output.

    For each line, the edit with the latest ``edited_at`` wins, with ties broken by the highest ``edit_id``.
    Deletes are stored as tombstones, so a late-arriving older ``put`` cannot restore the line.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.root = Location(spark, require_path(path, "table path"))
        merge_strategy = keep_latest_per_key(_KEY, ["edited_at", "edit_id"])
        self._rows = KeyedTable(
            spark, self.root / "lines", _ROW_SCHEMA, _KEY, merge_strategy
        )
        self._set_aside = AppendTable(
            spark, self.root / "set_aside", SCHEMAS["line_edits"]
        )
        self._sorted = VersionStore(spark, self.root / "sorted")

    def create(self, lines: DataFrame) -> None:
        """Initialize the table with the unedited lines."""
        default_exprs = [
            "bigint(NULL) AS edit_id",
            "timestamp(NULL) AS edited_at",
            "false AS deleted",
        ]
        self._rows.create(lines.selectExpr(*_KEY, "value", *default_exprs))

    def apply(self, edits: DataFrame) -> None:
        """Upsert and delete lines. Edits with an unknown kind or a null timestamp are quarantined.

        Applying edits is idempotent, so an interrupted caller can safely retry.
        """
        change_id = self._rows.next_change()
        self._set_aside.append(
            edits.filter(f"NOT ({_IS_VALID_EDIT})"), self._set_aside.next_batch()
        )
        valid_edits = edits.filter(_IS_VALID_EDIT)
        self._rows.upsert(
            valid_edits.selectExpr(
                *_KEY,
                "value",
                "edit_id",
                "edited_at",
                "edit_kind = 'delete' AS deleted",
            ),
            change_id,
        )

    def lines(self) -> DataFrame:
        """Return the current lines, each with the ``edit_id`` that last wrote it, or null if it was never edited."""
        return self._rows.read().filter("NOT deleted").select(*_KEY, "value", "edit_id")

    def set_aside(self) -> DataFrame:
        """Return the quarantined edits, deduplicated."""
        return self._set_aside.read().distinct()

    def refresh_sorted(self) -> Location:
        """Sort the current lines into a new text output version. The previous one stays current until it completes."""
        version = self._sorted.next_number()
        with self._sorted.publishing(version) as version_dir:
            write_sorted(valid_records(self.lines()), version_dir)
        self._sorted.forget_before(version - 1)
        return version_dir

    def sorted_output(self) -> Location:
        """Return the location of the latest complete text output."""
        return self._sorted.latest()
