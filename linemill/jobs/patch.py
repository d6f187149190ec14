"""Create and apply patches between versions of a sorted dataset, so that only changed lines are sent to replicas.

A patch is a table of removed and added lines with their positions, plus metadata with the digests of both versions.
Lines are compared exactly; line endings and file boundaries are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from linemill.arguments import PathLike
from linemill.functions.lines import sequence_digest
from linemill.jobs.concat import write_in_list_order
from linemill.jobs.sort import estimate_sort_tasks
from linemill.jobs.verification import VerificationError
from linemill.operators.generation import expand_counts
from linemill.operators.plan_facts import get_broadcast_threshold
from linemill.operators.positions import SortedRows
from linemill.operators.records import parse_records
from linemill.operators.sorting import sort_records
from linemill.sources.commit import finish_swap, replacing, staged
from linemill.sources.files import require_committed_output
from linemill.sources.filesystem import (
    Location,
    validate_input_path,
    validate_output_path,
)
from linemill.sources.parquet import read_table, write_table
from linemill.sources.text import TextSourceList, replace_with_lines, scan_numbered
from linemill.sources.workspace import checkpoint

# For an added line, ``after`` is the number of lines in the old version that precede it.
PATCH_SCHEMA = "action STRING, line_no BIGINT, value STRING, after BIGINT"

_METADATA_FILE = "_patch.json"
_VERSION_FILTERS = {"old": "NOT is_new", "new": "is_new"}

# Approximate minimum size and maximum count of the hash buckets used for the initial comparison.
_BUCKET_BYTES = 4 << 10
_MAX_BUCKETS = 1 << 18
# Broadcast overhead per change, excluding the line itself.
_CHANGE_BYTES = 64


def make_patch(
    spark: SparkSession, old_path: PathLike, new_path: PathLike, patch_path: PathLike
) -> DataFrame:
    """Write the patch from one sorted dataset to another, and return it in the format of :func:`read_patch`.

    For a line with ``m`` old and ``n`` new occurrences, the first ``min(m, n)`` are kept and the rest removed or added.
    Only lines in hash buckets that differ between versions are shuffled, so a small change needs only a small shuffle.
    Raises ``ValueError`` if the compared lines show that either version is not sorted.
    """
    patch = validate_output_path(spark, patch_path, [old_path, new_path])
    byte_count = validate_input_path(spark, new_path).extent().byte_count
    bucket_expr = f"pmod(xxhash64(value), {min(_MAX_BUCKETS, byte_count // _BUCKET_BYTES + 1)}) AS bucket"
    lines = scan_numbered(spark, [old_path, new_path]).selectExpr(
        "*", "source_idx = 1 AS is_new", bucket_expr
    )

    digests = (
        lines.selectExpr(
            *(
                f"{sequence_digest(condition)} AS {version}"
                for version, condition in _VERSION_FILTERS.items()
            )
        )
        .first()
        .asDict()
    )
    signed_hash = "CAST(xxhash64(1, value) AS DECIMAL(20, 0)) * IF(is_new, 1, -1)"
    changed_buckets = (
        lines.groupBy("bucket")
        .agg(expr(f"sum({signed_hash}) AS balance"))
        .filter("balance != 0")
    )
    changes = _changes(
        lines.join(broadcast(changed_buckets.select("bucket")), "bucket", "semi")
    )
    if not changes.count and digests["old"] != digests["new"]:
        raise ValueError(
            "the versions hold the same lines in another order, so one of them is not sorted"
        )

    patch_df = changes.with_total_in_place("growth").selectExpr(
        "action",
        "position AS line_no",
        "value",
        "IF(action = 'add', position - 1 - growth, NULL) AS after",
    )
    with replacing(patch) as folder:
        write_table(patch_df, folder)
        (folder / _METADATA_FILE).write_json(digests)
    return read_patch(spark, patch)


def _changes(lines: DataFrame) -> SortedRows:
    """Return the ``action``, ``position`` and ``value`` of each added or removed occurrence, in record order."""
    agg_exprs = (
        f"{agg_func}(line_no) FILTER (WHERE {condition}) AS {version}_{agg_func}"
        for version, condition in _VERSION_FILTERS.items()
        for agg_func in ("count", "min", "max")
    )
    changed_lines = checkpoint(
        lines.groupBy("value")
        .agg(*map(expr, agg_exprs))
        .filter("old_count != new_count")
    )
    parsed = parse_records(
        changed_lines.selectExpr("*", "value AS line")
    ).withColumnRenamed("line", "value")
    is_noncontiguous = " OR ".join(
        f"{version}_max - {version}_min >= {version}_count"
        for version in _VERSION_FILTERS
    )
    for (line,) in (
        parsed.filter(f"NOT ok OR {is_noncontiguous}")
        .selectExpr("left(value, 80)")
        .take(1)
    ):
        raise ValueError(
            f"a version is not sorted: {line!r} is malformed, or its copies lie apart"
        )

    change_counts = parsed.selectExpr(
        "IF(new_count > old_count, 'add', 'remove') AS action",
        "IF(new_count > old_count, new_max, old_max) AS last",
        "abs(new_count - old_count) AS copies",
        *("value", "number", "text"),
    )
    changes = expand_counts(change_counts, ["action", "last"], "copies").withColumn(
        "position", expr("last - position")
    )
    sorted_changes = sort_records(changes, ties=["position"]).select(
        "action", "position", "value"
    )
    return SortedRows(sorted_changes, growth="IF(action = 'add', 1, -1)")


def read_patch(spark: SparkSession, patch_path: PathLike) -> DataFrame:
    """Read each change's ``action`` (``remove`` or ``add``), ``line_no`` in the old or new version, and ``value``."""
    return read_table(spark, patch_path, PATCH_SCHEMA).drop("after")


def apply_patch(spark: SparkSession, patch_path: PathLike, copy_path: PathLike) -> bool:
    """Update a replica of the old version using only its contents and the patch; return whether it changed.

    Does nothing if the replica is already at the new version, and raises ``ValueError`` if it matches neither version.
    The result is staged next to the replica and swapped in only if it has the new version's digest; a mismatch raises
    :class:`VerificationError`. A patch within the broadcast threshold is applied without shuffling the replica.
    """
    patch = require_committed_output(spark, patch_path)
    replica = validate_output_path(spark, copy_path, [patch_path])
    finish_swap(replica)
    digests, (replica_digest, line_count) = (
        patch / _METADATA_FILE
    ).read_json(), _fingerprint_dataset(replica)
    if replica_digest == digests["new"]:
        return False
    if replica_digest != digests["old"]:
        raise ValueError(
            f"{replica} is neither the version that the patch starts from nor the one that it leads to"
        )

    changes = read_table(spark, patch, PATCH_SCHEMA)
    (patch_bytes,) = changes.selectExpr(
        f"nvl(sum(octet_length(value) + {_CHANGE_BYTES}), 0)"
    ).first()
    source = TextSourceList(spark, [replica])
    with staged(replica) as staging_dir:
        if (
            line_count
            and patch_bytes <= get_broadcast_threshold(spark)
            and source.is_numbered_in_place()
        ):
            write_in_list_order(
                source,
                _apply_patch_by_join(source.numbered(), line_count, changes),
                staging_dir,
            )
        else:
            num_partitions = estimate_sort_tasks(
                spark, replica.extent().byte_count + patch_bytes
            )
            replace_with_lines(
                _apply_patch_by_sort(source.numbered(), changes, num_partitions),
                staging_dir,
            )
        if _fingerprint_dataset(staging_dir)[0] != digests["new"]:
            raise VerificationError(
                f"the patch {patch} does not lead to its new version; {replica} is left as it was"
            )
    return True


def _fingerprint_dataset(dataset: Location) -> tuple[str, int]:
    return tuple(
        scan_numbered(dataset.spark, [dataset])
        .selectExpr(sequence_digest(), "count(*)")
        .first()
    )


def _apply_patch_by_join(
    old_lines: DataFrame, line_count: int, changes: DataFrame
) -> DataFrame:
    """Apply changes with a broadcast join. Additions join to the next old line, or to the last one when appended."""

    def collect_additions_expr(condition: str) -> str:
        return f"sort_array(collect_list(struct(line_no, value)) FILTER (WHERE {condition})).value"

    changes_by_line = changes.groupBy(
        expr(f"IF(action = 'add', least(after + 1, {line_count}), line_no) AS line")
    ).agg(
        expr(f"{collect_additions_expr(f'after < {line_count}')} AS above"),
        expr("bool_or(action = 'remove') AS is_removed"),
        expr(f"{collect_additions_expr(f'after = {line_count}')} AS below"),
    )
    lines = old_lines.join(broadcast(changes_by_line), expr("line_no = line"), "left")
    patched_expr = "IF(line IS NULL, array(value), concat(above, IF(is_removed, array(), array(value)), below))"
    return lines.selectExpr("_file", "_start", f"explode({patched_expr}) AS value")


def _apply_patch_by_sort(
    old_lines: DataFrame, changes: DataFrame, num_partitions: int
) -> DataFrame:
    """Apply changes in a single shuffle, sorting retained and added lines by their position in the old version.

    Each removal is a tombstone row at the same position as its line. Only positions with exactly one row are kept.
    """
    tombstones = changes.filter("action = 'remove'").selectExpr(
        "line_no AS after", "0L", "string(NULL)"
    )
    additions = changes.filter("action = 'add'").select("after", "line_no", "value")
    rows = (
        old_lines.selectExpr("line_no AS after", "0L AS line_no", "value")
        .union(tombstones)
        .union(additions)
    )
    by_position = rows.repartitionByRange(num_partitions, "after", "line_no").groupBy(
        "after", "line_no"
    )
    lines = by_position.agg(count("*").alias("rows"), F.max("value").alias("value"))
    return lines.filter("rows = 1 AND value IS NOT NULL").sortWithinPartitions(
        "after", "line_no"
    )
