"""Pure Python reference implementation of the line format and sort order, plus helpers for inspecting output files."""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Record = tuple[int, str]

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

_SPACES = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


def parse(line: str | None) -> Record | None:
    match = re.fullmatch(
        r"[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*\0*\.(.+)", line or "", re.DOTALL
    )
    if not match or not MIN_LONG <= int(match[1]) <= MAX_LONG:
        return None
    return int(match[1]), match[2].strip(_SPACES)


def parse_records(lines: Iterable[str | None]) -> list[Record]:
    return [record for record in map(parse, lines) if record]


def order_key(record: Record) -> tuple[bytes, int]:
    return record[1].encode("utf-16-be"), record[0]


def sorted_lines(lines: Iterable[str | None]) -> list[str]:
    return [
        f"{number}. {text}"
        for number, text in sorted(parse_records(lines), key=order_key)
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that reading it does not start Python workers."""
    columns = [field.split()[0] for field in schema.split(",")]
    rows = list(rows)
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)}),
        schema,
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_table_rows(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def write_file(path: Path, lines: Iterable[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return path


def to_local_path(path: object) -> Path:
    return Path(str(path).removeprefix("file:"))


def list_part_files(path: object) -> list[Path]:
    return sorted(to_local_path(path).rglob("part-*.txt"))


def read_dataset_bytes(path: object) -> bytes:
    return b"".join(part.read_bytes() for part in list_part_files(path))


def stored_lines(path: object) -> list[str]:
    """Return the lines of an output dataset, reading its part files in name order."""
    return read_dataset_bytes(path).decode().split("\n")[:-1]


def assert_frequencies(samples: Iterable, probabilities: Mapping) -> None:
    """Assert that each outcome's count is within six standard deviations plus 3 of its expected count."""
    observed = Counter(samples)
    assert set(observed) <= set(probabilities)
    for outcome, probability in probabilities.items():
        expected = observed.total() * probability
        assert (
            abs(observed[outcome] - expected)
            <= 6 * math.sqrt(expected * (1 - probability)) + 3
        ), outcome


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(0, store.executionsCount() - 150), 150)
        return {
            query.executionId(): query.physicalPlanDescription()
            for query in map(recent.apply, range(recent.size()))
        }

    previous_plans, plans = get_recent_plans(), []
    yield plans
    plans += [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > max(previous_plans, default=-1)
    ]


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setJobGroup(job_group, "measured")
    yield counts
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    counts += [
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
    sc._jsc.clearJobGroup()


def weighted_checksum(lines: Iterable[str]) -> int:
    return sum(
        position * zlib.crc32(line.encode()) for position, line in enumerate(lines, 1)
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    partition_ids = df.selectExpr("spark_partition_id() AS partition", "*").toArrow()[
        "partition"
    ]
    return partition_ids.value_counts().field("counts").to_pylist()
