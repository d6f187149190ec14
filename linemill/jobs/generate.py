"""Generate test files of random lines. No shuffle is needed, and large shards are split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike, require_positive
from linemill.functions.draws import DEFAULT_SEED
from linemill.functions.shards import DEFAULT_SHARDS
from linemill.jobs.sort import sort_file
from linemill.operators.generation import generate_random_lines, generate_row_ids
from linemill.sources.filesystem import validate_output_path
from linemill.sources.text import write_lines


def _generate_file_lines(
    spark: SparkSession, total: int, shards: int, seed: int, texts: Sequence[str] | None
) -> DataFrame:
    require_positive(total=total, shards=shards)
    return generate_random_lines(
        generate_row_ids(spark, range(total), "position"), total, shards, seed, texts
    )


def generate_file(
    spark: SparkSession,
    output_path: PathLike,
    total: int,
    shards: int = DEFAULT_SHARDS,
    seed: int = DEFAULT_SEED,
    texts: Sequence[str] | None = None,
) -> None:
    """Write ``total`` random lines as a single dataset, ordered by shard."""
    write_lines(_generate_file_lines(spark, total, shards, seed, texts), output_path)


def generate_shards(
    spark: SparkSession,
    output_path: PathLike,
    total: int,
    shards: int = DEFAULT_SHARDS,
    seed: int = DEFAULT_SEED,
    texts: Sequence[str] | None = None,
) -> None:
    """Write the same lines as :func:`generate_file`, with one ``shard=<n>`` partition per non-empty shard."""
    lines = _generate_file_lines(spark, total, shards, seed, texts)
    write_lines(
        lines.sortWithinPartitions("shard", "position"), output_path, by=["shard"]
    )


def generate_then_sort(
    spark: SparkSession,
    generated_path: PathLike,
    sorted_path: PathLike,
    total: int,
    shards: int = DEFAULT_SHARDS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Generate a file and write a sorted copy to another path. All arguments are validated before any write."""
    validate_output_path(
        spark, sorted_path, [validate_output_path(spark, generated_path)]
    )
    generate_file(spark, generated_path, total, shards, seed)
    sort_file(spark, generated_path, sorted_path)
