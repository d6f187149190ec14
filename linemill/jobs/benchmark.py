"""Generation and sort benchmarks for cluster sizing."""

from __future__ import annotations

import time
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.generate import generate_file
from linemill.jobs.sort import sort_file
from linemill.sources.workspace import scratch_folder

# Increasing line counts. The last two are typical cluster sizing targets: about 10 GB and 100 GB.
STANDARD_WORKLOADS = (4_000_000, 40_000_000, 400_000_000, 4_000_000_000)


def benchmark_sort(
    spark: SparkSession, line_counts: Sequence[int] = STANDARD_WORKLOADS
) -> DataFrame:
    """Generate and sort a file of each size in the shared directory, and report the timings.

    ``marginal_lines_per_second`` compares a sort with the next smaller one. It excludes fixed job startup
    overhead, so it is the throughput to use for cluster sizing. It is null if the larger sort was not slower.
    """
    if not line_counts:
        raise ValueError("line_counts must not be empty")
    rows = [_measure(spark, line_count) for line_count in sorted(set(line_counts))]
    marginal_rates = [None]
    for smaller, larger in pairwise(rows):
        delta_lines, delta_seconds = (
            larger[name] - smaller[name] for name in ("line_count", "sort_seconds")
        )
        marginal_rates.append(
            delta_lines / delta_seconds if delta_seconds > 0 else None
        )
    report = pa.Table.from_pylist(rows).append_column(
        "marginal_lines_per_second", pa.array(marginal_rates, pa.float64())
    )
    return spark.createDataFrame(report)


def _measure(spark: SparkSession, line_count: int) -> dict[str, object]:
    with scratch_folder(spark, "benchmark") as scratch_dir:
        generated_path = scratch_dir / "generated"
        sorted_path = scratch_dir / "sorted"
        generate_start = time.perf_counter()
        generate_file(spark, generated_path, line_count)
        sort_start = time.perf_counter()
        sort_file(spark, generated_path, sorted_path)
        sort_seconds = time.perf_counter() - sort_start
        byte_count = generated_path.extent().byte_count
        if sorted_path.extent().byte_count != byte_count:
            raise RuntimeError(
                f"sorting {line_count} generated lines changed their size"
            )
    return {
        "line_count": line_count,
        "cores": spark.sparkContext.defaultParallelism,
        "byte_count": byte_count,
        "generate_seconds": sort_start - generate_start,
        "sort_seconds": sort_seconds,
        "sorted_lines_per_second": line_count / sort_seconds,
    }
