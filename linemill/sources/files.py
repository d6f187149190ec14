"""Shared helpers for ordered text datasets and ordered Parquet tables.

A dataset is a folder of part files, ordered by file name and then by row position within each
file. Spark preserves this order on write, but reads files in splits, largest first, so the
order must be restored on read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, expr

from linemill.arguments import PathLike, require_path
from linemill.session import set_defaults, temporary_settings
from linemill.sources.commit import find_pending_replacement
from linemill.sources.filesystem import (
    CURRENT_RUN_PART_PREFIX,
    Location,
    validate_input_path,
    validate_output_path,
)

# Split offsets are broadcast for datasets within these limits. With Spark's 128 MB splits, that is
# about 500,000 rows of a path and three numbers. Larger datasets use a shuffle join.
MAX_BROADCAST_FILES = 250_000
MAX_BROADCAST_BYTES = 32 << 40

_SPLIT_COLUMNS = ["_file", "_start"]

# On a mounted file system, Hadoop writes a checksum file next to every file. Partitioned outputs
# have many small files, and disabling checksums cuts their write time by a third.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def decode_path_sql(path: str) -> str:
    """Return SQL that decodes percent escapes such as ``%20`` in a path, preserving literal plus signs."""
    return f"IF(contains({path}, '%'), nvl(try_url_decode(replace({path}, '+', '%2B')), {path}), {path})"


def partition_column_exprs(by: Mapping[str, str]) -> list[str]:
    """Return SQL that parses the partition columns ``by`` (name to type) from ``name=value`` folders in ``_path``."""
    value_exprs = {
        name: decode_path_sql(
            f"substring_index(substring_index(_path, '/{name}=', -1), '/', 1)"
        )
        for name in by
    }
    return [
        f"CAST({value_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in by.items()
    ]


def get_listing_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings to list files with one task per core, avoiding Spark's default overhead of one task per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def load(reader: DataFrameReader, locations: Sequence[Location]) -> DataFrame:
    """Recursively load all files at the given locations."""
    spark = locations[0].spark
    with temporary_settings(spark, get_listing_settings(spark)):
        return reader.option("recursiveFileLookup", True).load(
            [location.pattern for location in locations]
        )


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``_path`` of every file in a scan, including empty files, reusing Spark's existing file listing."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    path_expr = (
        f"regexp_replace({decode_path_sql('value')}, '^([^/]*:)///', '$1/') AS _path"
    )
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(path_expr)


def file_sizes(location: Location) -> DataFrame:
    """Return the ``_path`` and ``byte_count`` of each visible, non-empty file at a location without opening it."""
    files_df = load(location.spark.read.format("binaryFile"), [location])
    sizes_df = files_df.selectExpr(
        f"{decode_path_sql('_metadata.file_path')} AS _path", "length AS byte_count"
    )
    return sizes_df.coalesce(location.spark.sparkContext.defaultParallelism)


def list_input_files_under(df: DataFrame, folder: Location) -> list[str]:
    """Return the input files of ``df`` at or below ``folder``, with the folder's path prefix removed."""
    folder_uri = urlsplit(folder.hadoop_path.toUri().toString())
    prefix = unquote(folder_uri.path).rstrip("/")
    paths = (
        unquote(uri.path)
        for uri in map(urlsplit, df.inputFiles())
        if uri[:2] == folder_uri[:2]
    )
    return [
        path.removeprefix(prefix)
        for path in paths
        if f"{path}/".startswith(f"{prefix}/")
    ]


def validate_overwrite_target(df: DataFrame, path: PathLike) -> Location:
    """Check that ``path`` is safe to overwrite: any existing data must be a previous output that ``df`` does not read."""
    location = validate_output_path(df.sparkSession, path)
    if location.exists() and list_input_files_under(df, location):
        raise ValueError(
            f"output path {location} overlaps the input of what is to be written there"
        )
    return location


def make_overwrite_writer(
    df: DataFrame, by: Sequence[str] = (), keep_other_groups: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites the whole output, or only the partitions in ``df`` if ``keep_other_groups``."""
    options = {
        "partitionOverwriteMode": "dynamic" if keep_other_groups else "static",
        "maxRecordsPerFile": 0,
        "mapreduce.output.basename": CURRENT_RUN_PART_PREFIX,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    writer = df.write.mode("overwrite").options(**options)
    return writer.options(**_NO_CHECKSUM_OPTIONS).partitionBy(*by) if by else writer


def require_committed_output(spark: SparkSession, path: PathLike) -> Location:
    """Return the location of a committed dataset or one of its partitions. Raise if the write did not complete."""
    replacement = find_pending_replacement(
        Location(spark, require_path(path, "input path"))
    )
    location = dataset_root = replacement or validate_input_path(spark, path)
    while not dataset_root.is_complete():
        if "=" not in dataset_root.name:
            raise ValueError(f"{location} is not a finished output")
        dataset_root = dataset_root.parent
    return location


@dataclass(frozen=True)
class PositionedRows:
    """Rows read from files, each tagged with its ``_file``, split offset ``_start`` and ``_row`` counter.

    Line numbers are assigned in two passes without shuffling the data. The first counts the rows in
    each split, and the second offsets each row's counter by the row count of all preceding splits.
    """

    rows: DataFrame
    locations: Sequence[Location]

    def splits(self, *extra_aggregates: str) -> DataFrame:
        """Return one row per split, with its decoded ``_path`` and any extra aggregates."""
        spark = self.rows.sparkSession
        # Without this setting, splits depend on the available cores, so executor loss would change them between passes.
        set_defaults(
            spark,
            {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
        )
        aggregates = ["min(_row) AS _first", "count(*) AS _count", *extra_aggregates]
        split_stats_df = self.rows.groupBy(_SPLIT_COLUMNS).agg(*map(expr, aggregates))
        return split_stats_df.selectExpr("*", f"{decode_path_sql('_file')} AS _path")

    def numbered(
        self,
        splits_df: DataFrame,
        partition_cols: Sequence[str],
        carry: Sequence[str] = (),
        file_order: str = "_path",
    ) -> DataFrame:
        """Add a one-based ``line_no`` that restarts for each group of ``partition_cols`` in ``splits_df``.

        ``carry`` lists additional expressions over ``splits_df`` to propagate to every row of a split.
        """
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        offset_expr = f"sum(_count) OVER ({partition_clause} ORDER BY {file_order}, _start) - _count"
        offsets_df = splits_df.selectExpr(
            *_SPLIT_COLUMNS, "_first", "_count", f"{offset_expr} AS _earlier", *carry
        )
        if self.has_few_splits():
            offsets_df = broadcast(offsets_df)
        line_no_expr = """IF(_row >= _first AND _row < _first + _count, _earlier + _row - _first + 1,
            raise_error(concat('file changed while it was being read: ', _file)))"""
        return self.rows.join(offsets_df, _SPLIT_COLUMNS, "left").selectExpr(
            "*", f"{line_no_expr} AS line_no"
        )

    def numbered_by_folder(
        self, splits_df: DataFrame, by: Mapping[str, str], carry: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the partition columns ``by`` from ``name=value`` folders and number the rows within each partition."""
        return self.numbered(
            splits_df.selectExpr("*", *partition_column_exprs(by)),
            list(by),
            [*by, *carry],
        )

    def has_few_splits(self) -> bool:
        sizes = [location.extent() for location in self.locations]
        return (
            sum(size.file_count for size in sizes) <= MAX_BROADCAST_FILES
            and sum(size.byte_count for size in sizes) <= MAX_BROADCAST_BYTES
        )
