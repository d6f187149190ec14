"""Spark session creation, configuration and partition sizing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark zero-pads part file numbers to five digits. Above this limit,
# file name order would no longer match partition order.
MAX_PARTITIONS = 100_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The parameter types of MBeanServer.invoke.
_INVOKE_PARAMETERS = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("linemill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> dict[str, object]:
    """Return the subset of ``settings`` not explicitly set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def set_defaults(spark: SparkSession, settings: Mapping[str, object]) -> None:
    """Apply SQL settings for the rest of the session without overriding explicitly set values."""
    for name, value in get_unset_settings(spark, settings).items():
        spark.conf.set(name, str(value))


def trim_native_memory(spark: SparkSession) -> bool:
    """Release the Spark driver's freed native memory to the operating system.

    After compiling and running hundreds of plans, the C allocator retains a few hundred megabytes that count against
    the container's memory limit. Does nothing and returns False if the JVM lacks ``System.trim_native_heap``.
    """
    java = spark._jvm.java
    gateway = spark.sparkContext._gateway
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J resolves methods on the concrete class, which is not exported here, so use reflection on the interface.
    param_types = gateway.new_array(java.lang.Class, 4)
    for i, class_name in enumerate(_INVOKE_PARAMETERS):
        param_types[i] = java.lang.Class.forName(class_name)
    invoke_method = java.lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    try:
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JJavaError:
        return False
    return True


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the number of partitions to use for ``total_size`` rows or bytes.

    Large inputs get one partition per ``partition_size``. Smaller inputs are still spread across
    the available cores, as long as task startup overhead does not exceed the work itself.
    """
    max_useful_partitions = -(-total_size * 256 // partition_size)
    required_partitions = -(-total_size // partition_size)
    return max(
        1,
        min(
            MAX_PARTITIONS,
            max(
                required_partitions,
                min(max_useful_partitions, spark.sparkContext.defaultParallelism),
            ),
        ),
    )
