"""Test data generation. Each query sizes its output from an input table's row count or job settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linemill.functions.lines import is_valid
from linemill.functions.literals import sql_array
from linemill.functions.shards import DEFAULT_SHARDS, shard_at
from linemill.jobs import generate, lookalike, requested, resumable
from linemill.jobs.benchmark import benchmark_sort
from linemill.operators import generation
from linemill.plans import duck
from linemill.sources.tables import table
from linemill.sources.text import read_partitioned_lines, read_output
from linemill.sources.workspace import make_temp_path


def generate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many random records as the typed table has rows, with texts from the user's vocabulary."""
    record_count = table(spark, data_dir, "typed_records").count()
    return generation.generate_records(
        spark, record_count, texts=table(spark, data_dir, "sample_texts")
    )


def generate_skewed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`generate_records`, but sample texts by vocabulary weight to test sorting under skew."""
    record_count = table(spark, data_dir, "typed_records").count()
    return generation.generate_skewed_records(
        table(spark, data_dir, "sample_texts"), record_count
    )


def _with_shard(lines: DataFrame, total_lines: int) -> DataFrame:
    return lines.selectExpr(
        "line_no",
        f"{shard_at('(line_no - 1)', total_lines, DEFAULT_SHARDS)} AS shard",
        "value",
    )


def generate_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random text file in eight balanced shards, matching the input's total line count."""
    output_path = make_temp_path(spark, "generate_file")
    total_lines = table(spark, data_dir, "raw_lines").count()
    generate.generate_file(spark, output_path, total_lines)
    return _with_shard(read_output(spark, output_path), total_lines)


def generate_file_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`generate_file`, but stop halfway, resume, and report which attempt wrote each line."""
    output_path = make_temp_path(spark, "generate_file_resume")
    total_lines = table(spark, data_dir, "raw_lines").count()
    resumable.generate_file_resumable(
        spark, output_path, total_lines, stop_after=DEFAULT_SHARDS // 2
    )
    resumable.generate_file_resumable(spark, output_path, total_lines)
    attempts = sql_array(
        (
            attempt
            for _, attempt in sorted(
                resumable.finished_pieces(spark, output_path).items()
            )
        ),
        "BIGINT",
    )
    lines = _with_shard(read_output(spark, output_path), total_lines)
    return lines.selectExpr(
        "line_no", "shard", f"{attempts}[shard] AS attempt", "value"
    )


def generate_then_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same file as :func:`generate_file`, sort it, and return the sorted lines."""
    output_path = make_temp_path(spark, "generate_then_sort")
    total_lines = table(spark, data_dir, "raw_lines").count()
    generate.generate_then_sort(
        spark, f"{output_path}/generated", f"{output_path}/sorted", total_lines
    )
    return read_output(spark, f"{output_path}/sorted")


def run_generate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each requested generation job from its raw settings and return its output lines."""
    output_path = make_temp_path(spark, "run_generate_jobs")
    requested.run_generate_jobs(table(spark, data_dir, "job_settings"), output_path)
    return read_output(spark, output_path, {"job_id": "BIGINT"})


def generate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested dataset as separate shards and count the valid lines per shard."""
    output_path = make_temp_path(spark, "generate_shards")
    requested.run_generate_jobs(
        table(spark, data_dir, "job_settings"), output_path, separate_shards=True
    )
    partition_schema = {"job_id": "BIGINT", "shard": "BIGINT"}
    output_lines = read_partitioned_lines(spark, output_path, partition_schema)
    return output_lines.groupBy(*partition_schema).agg(
        expr(f"count_if({is_valid('value')}) AS line_count")
    )


SHARD_SIZES_SQL = f"""
    WITH jobs AS (
        SELECT job_id, {duck.parse_integer("total_lines")} AS total, {duck.parse_integer("chunk_count", "INT")} AS shards
        FROM job_settings WHERE choice = '1' AND NOT {duck.is_blank("output_path")})
    SELECT job_id, shard, total // shards + (shard < total % shards)::BIGINT AS line_count
    FROM (SELECT *, unnest(range(least(total, shards))) AS shard FROM jobs WHERE total > 0 AND shards > 0)"""


def learned_lookalike_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input and write synthetic data with the same line count, skew, lengths and malformed rate."""
    output_path = make_temp_path(spark, "learned_lookalike_file")
    lookalike.learn_profile(
        table(spark, data_dir, "raw_lines"), f"{output_path}/profile"
    )
    lookalike.generate_lookalike(
        spark, f"{output_path}/profile", f"{output_path}/lines"
    )
    return read_output(spark, f"{output_path}/lines")


def sort_benchmark(
    spark: SparkSession, data_dir: str, line_counts: Sequence[int] | None = None
) -> DataFrame:
    """Benchmark generating and sorting a file of each size (default: 0.25x, 1x and 4x the input line count).

    Pass :data:`~linemill.jobs.benchmark.STANDARD_WORKLOADS` to run up to four billion lines.
    """
    total_lines = table(spark, data_dir, "raw_lines").count()
    return benchmark_sort(
        spark,
        line_counts or [max(1, total_lines * quarters // 4) for quarters in (1, 4, 16)],
    )
