"""Test that overwriting an output takes one write and keeps the old output readable until the new one is complete."""

from __future__ import annotations

import pytest

from linemill import read_output, sort_file, write_lines
from linemill.sources import filesystem
from linemill.sources.commit import staging_in, swap_entries
from linemill.sources.filesystem import CURRENT_RUN_PART_PREFIX, Location
from linemill.sources.parquet import write_table
from tests.model import (
    create_df,
    to_local_path,
    plans_run,
    stored_lines,
    collect_tuples,
    write_file,
)
from tests.test_sort_jobs import SimulatedCrash, list_entry_names


def lines_of(spark, *values):
    return create_df(spark, zip(values), "value STRING")


@pytest.mark.parametrize("write", [write_lines, write_table])
def test_overwrite_writes_once_and_leaves_no_stale_files(spark, tmp_path, write):
    write(lines_of(spark, "old"), tmp_path / "out")
    old_parts = set((tmp_path / "out").glob("part-*"))
    with plans_run(spark) as plans:
        write(lines_of(spark, "new", "lines"), tmp_path / "out")
    assert len(plans) == 1 and "InsertIntoHadoopFsRelationCommand" in plans[0]
    assert list_entry_names(tmp_path) == ["out"] and old_parts.isdisjoint(
        (tmp_path / "out").iterdir()
    )


def test_old_output_is_intact_during_and_after_failed_write(spark, tmp_path):
    output = tmp_path / "out"
    write_lines(lines_of(spark, "old", "lines"), output)
    original_contents = {path: path.read_bytes() for path in output.iterdir()}

    def check_output_and_fail(batches):
        yield from batches
        is_intact = {
            path: path.read_bytes() for path in output.iterdir()
        } == original_contents
        raise OSError(f"made-up failure, with the old output whole: {is_intact}")

    with pytest.raises(Exception, match="old output whole: True"):
        write_lines(
            lines_of(spark, "new").mapInArrow(check_output_and_fail, "value STRING"),
            output,
        )
    assert sorted(collect_tuples(read_output(spark, output))) == [
        (1, "old"),
        (2, "lines"),
    ]


def test_crash_between_renames_leaves_new_output_readable(spark, tmp_path, monkeypatch):
    output = tmp_path / "out [1]"
    original_rename = Location.rename_to
    write_lines(lines_of(spark, "old"), output)

    def crash_before_second_rename(location, target):
        if target.name == output.name:
            raise SimulatedCrash
        original_rename(location, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename_to", crash_before_second_rename)
        write_lines(lines_of(spark, "new"), output)
    assert not output.exists() and collect_tuples(read_output(spark, output)) == [
        (1, "new")
    ]
    with pytest.raises(Exception, match="must not be null"):
        write_lines(lines_of(spark, "newer", None), output)
    assert stored_lines(output) == ["new"]


@pytest.mark.parametrize(
    "name", ["out/part-linemill-of-another-run.txt", "out/part-00000.txt", "out"]
)
def test_overwrite_backs_up_output_from_another_writer(spark, tmp_path, caplog, name):
    write_file(tmp_path / "data" / name, ["9. earlier"])
    sort_file(
        spark, write_file(tmp_path / "in", ["2. b", "1. a"]), tmp_path / "data/out"
    )
    (backup,) = (tmp_path / "data").glob(".out.linemill-replaced-*")
    assert (
        stored_lines(tmp_path / "data/out") == ["1. a", "2. b"]
        and backup.name in caplog.text
    )
    assert (backup / name.removeprefix("out").lstrip("/")).read_text() == "9. earlier\n"


def test_large_output_entries_are_checked_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "_MOST_FILES_WALKED", 0)
    monkeypatch.setattr(Location, "walk", lambda location: iter(()))
    lines_df = spark.range(6).selectExpr("id", "string(id) AS value")
    for _ in range(2):
        write_lines(lines_df, tmp_path / "out", by=["id"])
    assert list_entry_names(tmp_path) == ["out"]
    original_fingerprint = Location(spark, tmp_path / "out").fingerprint()
    write_file(tmp_path / "out/id=3/_notes/.thesis", ["only copy"])
    assert Location(spark, tmp_path / "out").fingerprint() != original_fingerprint
    with pytest.raises(ValueError, match="id=3/_notes/.thesis"):
        write_lines(lines_df, tmp_path / "out", by=["id"])


def test_swap_entries_is_idempotent(spark, tmp_path):
    part = f"{CURRENT_RUN_PART_PREFIX}-0.txt"
    for name in (f"folder/{part}", f"gone/{part}", "file", "other"):
        write_file(tmp_path / name, ["old"])
    with staging_in(Location(spark, tmp_path)) as staging:
        for name in (f"a/{part}", "b", "c"):
            write_file(to_local_path(staging) / name, ["new"])
        replacements = {"folder": "a", "file": "b", "deep/er": "c"}
        rows = [
            ("gone", None),
            *(
                (entry, f"{staging.name}/{name}")
                for entry, name in replacements.items()
            ),
        ]
        for _ in range(2):
            swap_entries(
                create_df(spark, rows, "entry STRING, successor STRING"), staging.parent
            )
    files = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert files == {
        f"folder/{part}": "new\n",
        "file": "new\n",
        "deep/er": "new\n",
        "other": "old\n",
    }
