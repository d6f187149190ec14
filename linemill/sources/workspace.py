"""Scratch directories and checkpoints on storage shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from linemill.arguments import PathLike
from linemill.sources.blobs import run_per_partition
from linemill.sources.filesystem import Location, should_distribute_listing
from linemill.sources.listing import TaskFolder, list_to_depth

# Minimum file count at which a distributed delete is worth the task overhead.
_DISTRIBUTED_DELETE_THRESHOLD = 5_000
# Fewer top-level entries than this give too little parallelism, so their children are distributed instead.
_FEW_ENTRIES = 1_000


class ManagedFolder(Location):
    """A directory that this instance creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.make_folder()

    @classmethod
    def written(
        cls, spark: SparkSession, path: PathLike, write: Callable[[Location], None]
    ) -> ManagedFolder:
        """Call ``write`` on ``path`` and take ownership of the result, which may overwrite existing output."""
        folder = cls.__new__(cls)
        Location.__init__(folder, spark, path)
        already_existed = folder.exists()
        try:
            write(folder)
        except BaseException:
            if not already_existed:
                folder.remove()
            raise
        return folder

    def remove(self) -> None:
        remove_owned_location(self)


def remove_owned_location(location: Location) -> None:
    """Delete a location created by this run. Executors clear large directories and the driver deletes the rest."""
    if (
        should_distribute_listing([location])
        and location.count_files(_DISTRIBUTED_DELETE_THRESHOLD)
        == _DISTRIBUTED_DELETE_THRESHOLD
    ):
        # Cleanup also runs after a job failure, when Spark may be unable to launch tasks.
        with suppress(Py4JError, PySparkException):
            _delete_contents_distributed(location)
    location.file_system.delete(location.hadoop_path, True)


def _delete_contents_distributed(location: Location) -> None:
    task_folder = TaskFolder.at(location)

    def delete_entries(batches: Iterable[pa.RecordBatch]) -> None:
        file_system, root = task_folder.open()
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            delete = (
                file_system.delete_dir
                if entry["byte_count"] is None
                else file_system.delete_file
            )
            with suppress(FileNotFoundError):
                delete(f"{root}/{entry['file']}")

    entries_df = checkpoint(list_to_depth([location], 1, hidden_too=True))
    run_per_partition(
        (
            entries_df
            if entries_df.count() >= _FEW_ENTRIES
            else list_to_depth([location], 2, hidden_too=True)
        ),
        delete_entries,
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    In local mode, fall back to a temporary directory that is deleted when Python exits. On a cluster
    the directory must be configured, because executors cannot access the driver's local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="linemill-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/linemill/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a temporary directory under the shared root and delete it on exit."""
    folder = ManagedFolder(spark, make_temp_path(spark, label))
    try:
        yield folder
    finally:
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that preserves its partitions and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
