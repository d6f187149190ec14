from __future__ import annotations

from types import SimpleNamespace

import pytest

from linemill.sources import workspace
from linemill.sources.workspace import ManagedFolder, scratch_folder, get_shared_root
from tests.model import to_local_path, write_file


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Build a minimal SparkSession stub for resolving the shared root."""
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session(master, None))


def test_shared_root_falls_back_to_temp_dir_in_local_mode():
    assert to_local_path(get_shared_root(make_stub_session("local[2]", None))).is_dir()


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark, "test") as folder:
        (folder / "note").touch()
        raise KeyError
    assert (
        to_local_path(folder).is_relative_to(to_local_path(get_shared_root(spark)))
        and not folder.exists()
    )


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, tmp_path)


@pytest.mark.parametrize(
    "few_entries", [1, 99], ids=["by entries", "by their contents"]
)
def test_distributed_delete_removes_only_managed_folder_contents(
    spark, tmp_path, monkeypatch, few_entries
):
    monkeypatch.setattr(workspace, "_FEW_ENTRIES", few_entries)
    managed_folder = ManagedFolder(spark, tmp_path / "own")
    unmanaged_file = write_file(tmp_path / "own too/a", ["only copy"])
    for name in ("a", ".hidden", "b/c", "b/d/e"):
        write_file(to_local_path(managed_folder) / name, ["1. a"])
    workspace._delete_contents_distributed(managed_folder)
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [unmanaged_file]
