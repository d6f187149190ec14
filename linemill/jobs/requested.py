"""Run a table of job requests as one batch that shares a few Spark stages.

Every job writes to ``job_id=<id>`` under one output folder, so jobs stay isolated even when they
request the same path. The ``_ledger`` table in that folder has one row per request: the requested
path, and either ``done`` with its line count or the reason it was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.arguments import PathLike
from linemill.functions.draws import DEFAULT_SEED
from linemill.jobs.sort import write_sorted_groups
from linemill.operators.generation import expand_counts, generate_random_lines
from linemill.operators.joins import skew_aware_join
from linemill.operators.records import valid_records
from linemill.operators.settings import check_generate_requests, check_sort_requests
from linemill.sources.commit import replacing
from linemill.sources.filesystem import Location, validate_output_path
from linemill.sources.parquet import read_table, write_table
from linemill.sources.small_groups import are_many_and_small, write_small_groups
from linemill.sources.text import write_lines
from linemill.sources.workspace import scratch_folder

_LEDGER = "_ledger"
_LEDGER_SCHEMA = "job_id BIGINT, output_path STRING, status STRING, line_count BIGINT"
_RANDOM_LINE_BYTES = 27


def read_ledger(spark: SparkSession, output_path: PathLike) -> DataFrame:
    """Read the outcome of each request from the ledger."""
    return read_table(spark, Location(spark, output_path) / _LEDGER, _LEDGER_SCHEMA)


def _write_ledger(requests: DataFrame, line_count_expr: str, output: Location) -> None:
    outcome_exprs = [
        "IF(status = 'ok', 'done', status) AS status",
        f"IF(status = 'ok', {line_count_expr}, NULL) AS line_count",
    ]
    write_table(
        requests.selectExpr("job_id", "output_path", *outcome_exprs), output / _LEDGER
    )


def run_generate_jobs(
    settings: DataFrame,
    output_path: PathLike,
    seed: int = DEFAULT_SEED,
    separate_shards: bool = False,
) -> None:
    """Generate a file for every valid request. With ``separate_shards``, write each shard to its own folder."""
    output = validate_output_path(settings.sparkSession, output_path)
    requests = check_generate_requests(settings)
    valid_requests = requests.filter("status = 'ok'").select(
        "job_id", "total_lines", "chunk_count"
    )
    positions = expand_counts(valid_requests, ["job_id"], "total_lines")
    lines = generate_random_lines(
        positions, "total_lines", "chunk_count", seed, by=["job_id"]
    )
    partition_cols = ["job_id", "shard"] if separate_shards else ["job_id"]
    sorted_lines = lines.sortWithinPartitions(*partition_cols, "position")
    size_exprs = (
        "least(total_lines, chunk_count)" if separate_shards else "1"
    ), f"total_lines * {_RANDOM_LINE_BYTES}D"
    if are_many_and_small(
        *valid_requests.selectExpr(
            *(f"nvl(sum({expr}), 0)" for expr in size_exprs)
        ).first(),
        output,
    ):
        with replacing(output) as folder:
            write_small_groups(sorted_lines, folder, partition_cols)
    else:
        write_lines(sorted_lines, output, by=partition_cols)
    _write_ledger(requests, "total_lines", output)


def run_sort_jobs(
    settings: DataFrame, files: DataFrame, lines: DataFrame, output_path: PathLike
) -> None:
    """Sort the input of every valid request. ``files`` lists paths by ``file_id``, and ``lines`` holds their lines."""
    spark = settings.sparkSession
    output = validate_output_path(spark, output_path)
    with scratch_folder(spark, "sort-requests") as scratch:
        write_table(check_sort_requests(settings, files), scratch)
        requests = read_table(
            spark,
            scratch,
            "job_id BIGINT, output_path STRING, file_id BIGINT, status STRING",
        )
        valid_requests = requests.filter("status = 'ok'").select("job_id", "file_id")
        input_records = valid_records(lines.select("file_id", "value"))
        job_records = skew_aware_join(
            input_records, valid_requests, ["file_id"], right_repeats=True
        )
        write_sorted_groups(
            job_records, output, "job_id", group_count=valid_requests.count()
        )
        record_counts = input_records.groupBy("file_id").agg(
            F.expr("count(*) AS records")
        )
        _write_ledger(
            skew_aware_join(requests, record_counts, ["file_id"], "left"),
            "coalesce(records, 0)",
            output,
        )
