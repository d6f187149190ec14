"""Inspect query plans and size estimates before execution. PySpark has no public API for this."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from linemill.session import get_shuffle_partitions

# Minimum input size per partition to justify having more partitions than cores.
_MIN_PARTITION_BYTES = 2 << 20

# Physical plan nodes that produce the same rows in the same order on every task attempt.
_DETERMINISTIC_PLAN_NODES = frozenset(
    "AdaptiveSparkPlan FileScan Range LocalTableScan ColumnarToRow Project Filter Generate Union "
    "BroadcastHashJoin BroadcastExchange".split()
)
_PLAN_NODE_PATTERN = re.compile(r"^[ :+-]*(?:\*\(\d+\) )?(\w+)", re.MULTILINE)


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is at most :func:`get_broadcast_threshold`."""
    return _estimate_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= get_broadcast_threshold(df.sparkSession)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced if the sources of ``df`` are too small to need it."""
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if shuffle_partitions <= cores:
        return shuffle_partitions
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        _estimate_size_bytes(sources.apply(index)) for index in range(sources.size())
    )
    return min(shuffle_partitions, max(cores, source_bytes // _MIN_PARTITION_BYTES))


def has_repeatable_order(df: DataFrame) -> bool:
    """Return whether row order is deterministic across task retries. After a shuffle it is not."""
    return _DETERMINISTIC_PLAN_NODES.issuperset(
        _PLAN_NODE_PATTERN.findall(df._jdf.queryExecution().executedPlan().toString())
    )


def drop_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Clear the size estimate of a checkpointed DataFrame before the next loop iteration.

    A checkpoint keeps its estimate, and a join multiplies estimates. In a loop their digit count would double
    on every iteration, until planning takes longer than execution.
    """
    spark = checkpointed.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed._jdf.rdd(), checkpointed._jdf.schema()
        ),
        spark,
    )
