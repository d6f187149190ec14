"""Test that results stay correct after task failures and shuffle data loss, such as when an executor is lost."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linemill import format_records, sort_records, write_lines
from linemill.operators.positions import SortedRows
from linemill.operators.records import RECORD_SCHEMA
from tests.awkward import generate_edge_case_records
from tests.model import create_df, order_key, stored_lines, collect_tuples

RECORDS = generate_edge_case_records(random.Random(3), 20_000)
SORTED_RECORDS = sorted(RECORDS, key=order_key)


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Fail the first attempt of every task after it has emitted its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def inject_shuffle_loss(
    df: DataFrame, shuffle_dirs: list[Path], partition_id: int, marker_file: Path
) -> DataFrame:
    """Delete the session's shuffle files when ``partition_id`` first runs, and write its stage ID to ``marker_file``."""

    def delete_shuffle_files_once(batches):
        task_context = TaskContext.get()
        if task_context.partitionId() == partition_id and not marker_file.exists():
            marker_file.write_text(str(task_context.stageId()))
            for file in [
                file
                for directory in shuffle_dirs
                for file in directory.rglob("shuffle_*")
            ]:
                file.unlink(missing_ok=True)
        yield from batches

    return df.mapInArrow(delete_shuffle_files_once, df.schema)


@pytest.fixture
def shuffle_folders(spark):
    """Yield the shuffle directories, then stop the session: shuffle loss makes Spark treat the only executor as lost."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    yield [Path(directory.getPath()) for directory in disk_block_manager.localDirs()]
    spark.stop()


@pytest.fixture
def stored(spark, tmp_path) -> DataFrame:
    create_df(spark, RECORDS, RECORD_SCHEMA).write.parquet(str(tmp_path / "records"))
    return spark.read.parquet(str(tmp_path / "records"))


def test_sort_recovers_from_task_failures(stored, tmp_path):
    write_lines(
        inject_first_attempt_failure(
            format_records(sort_records(inject_first_attempt_failure(stored)))
        ),
        tmp_path / "out",
    )
    assert stored_lines(tmp_path / "out") == [
        f"{number}. {text}" for number, text in SORTED_RECORDS
    ]


@pytest.mark.parametrize("shuffled_before", [False, True])
def test_shuffle_recomputation_does_not_lose_or_duplicate_rows(
    spark, stored, shuffle_folders, tmp_path, shuffled_before
):
    cores = spark.sparkContext.defaultParallelism
    sorted_df = sort_records(
        stored.repartition(6) if shuffled_before else stored, partitions=5 * cores
    )
    fault_injected_df = inject_shuffle_loss(
        sorted_df, shuffle_folders, 2 * cores, tmp_path / "loss"
    )
    assert collect_tuples(SortedRows(fault_injected_df).numbered()) == [
        (line_no, *record) for line_no, record in enumerate(SORTED_RECORDS, 1)
    ]
    stage = spark.sparkContext.statusTracker().getStageInfo(
        int((tmp_path / "loss").read_text())
    )
    assert stage.currentAttemptId > 0
