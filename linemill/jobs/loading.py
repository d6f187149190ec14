"""Load text files into a typed table partitioned by landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike
from linemill.operators.joins import skew_aware_join
from linemill.operators.landing import with_landed_day
from linemill.operators.records import RECORD_SCHEMA, valid_records
from linemill.sources.files import make_overwrite_writer
from linemill.sources.filesystem import validate_input_path, validate_output_path
from linemill.sources.keyed_table import KeyedTable
from linemill.sources.parquet import write_table
from linemill.sources.workspace import checkpoint

_SCHEMA = f"file_id BIGINT, line_no BIGINT, {RECORD_SCHEMA}, landed_day STRING"
_LEDGER = "_ledger"
_LEDGER_SCHEMA = "file_id BIGINT, landed_day STRING"


def read_records_table(spark: SparkSession, table_path: PathLike) -> DataFrame:
    """Read the records table, with columns ``file_id``, ``line_no``, ``number``, ``text`` and ``landed_day``."""
    return spark.read.schema(_SCHEMA).parquet(
        validate_input_path(spark, table_path).pattern
    )


def load_records_table(
    lines: DataFrame, files: DataFrame, table_path: PathLike
) -> None:
    """Load the records of complete files, replacing any rows previously loaded from those files.

    The batch covers every file in ``lines`` or in the listing ``files``, which provides ``landed_at``.
    Only partitions that gain or lose rows are read and rewritten. To identify them, the ``_ledger``
    table records each file's partition before any of its rows are written there.
    """
    spark = lines.sparkSession
    table = validate_output_path(spark, table_path)
    ledger = KeyedTable(
        spark,
        table / _LEDGER,
        _LEDGER_SCHEMA,
        ["file_id", "landed_day"],
        lambda df: df.distinct(),
    )
    batch_files = (
        lines.select("file_id").unionByName(files.select("file_id")).distinct()
    )
    batch_files = checkpoint(
        with_landed_day(batch_files, files).select("file_id", "landed_day")
    )
    records = valid_records(
        with_landed_day(lines.select("file_id", "line_no", "value"), files)
    )
    previous_days: set[str] = set()
    if table.exists():
        existing = read_records_table(spark, table)
        candidates = existing.filter(
            existing["landed_day"].isin(
                _collect_landed_days(ledger.read().join(batch_files, "file_id", "semi"))
            )
        )
        previous_days = _collect_landed_days(
            candidates.select("file_id", "landed_day")
            .distinct()
            .join(batch_files, "file_id", "semi")
        )
        affected = existing.filter(
            existing["landed_day"].isin(
                previous_days | _collect_landed_days(batch_files)
            )
        )
        records = records.unionByName(
            skew_aware_join(affected, batch_files, ["file_id"], "anti")
        )
    ledger.upsert(batch_files, ledger.next_change())

    write_metrics = Observation()
    observed = records.hint("rebalance", "landed_day").observe(
        write_metrics, expr("collect_set(landed_day) AS days")
    )
    make_overwrite_writer(observed, ["landed_day"], keep_other_groups=True).parquet(
        table.path
    )
    # Dynamic overwrite only replaces partitions that receive rows, so clear any that are now empty.
    for day in previous_days.difference(write_metrics.get["days"]):
        write_table(records.drop("landed_day").limit(0), table / f"landed_day={day}")


def _collect_landed_days(df: DataFrame) -> set[str]:
    return {day for (day,) in df.select("landed_day").distinct().collect()}
