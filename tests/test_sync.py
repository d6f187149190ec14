from __future__ import annotations

import os

import pytest

from linemill import read_output, sync_sorted_folder
from linemill.jobs import sync
from tests.model import (
    list_part_files,
    sorted_lines,
    stored_lines,
    collect_tuples,
    weighted_checksum,
    write_file,
)
from tests.test_sort_jobs import DIRTY_LINES, SimulatedCrash, list_entry_names


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that syncs the given files, verifies counts and checksums, and returns each file's status."""
    run_ids = iter(range(100))

    def sync_files(files):
        input_dir = tmp_path / f"in{next(run_ids)}"
        input_dir.mkdir()
        for name, lines in files.items():
            write_file(input_dir / name, lines)
        report = collect_tuples(sync_sorted_folder(spark, input_dir, tmp_path / "out"))
        expected = {name: sorted_lines(lines) for name, lines in files.items()}
        assert {row[0]: row[2:] for row in report if row[2:] != (None, None)} == {
            name: (len(lines), weighted_checksum(lines))
            for name, lines in expected.items()
        }
        return {row[0]: row[1] for row in report}

    return sync_files


def test_sync_sorts_only_new_and_changed_files_and_propagates_deletes(
    spark, run, tmp_path
):
    output_dir = tmp_path / "out"
    special_name = "a/50% [é]+"
    initial_files = {
        "same": DIRTY_LINES,
        special_name: ["2. b"],
        "turned": ["2. b", "1. a"],
        "void": ["1. a"],
        "x=gone": ["1. a"],
        "nil": [],
    }
    assert run(initial_files) == dict.fromkeys(initial_files, "added")
    unchanged_parts = list_part_files(output_dir / "file=same") + list_part_files(
        output_dir / "file=nil"
    )

    updated_files = {
        "same": DIRTY_LINES,
        special_name: ["2. b", ""],
        "turned": ["1. a", "2. b"],
        "void": ["junk"],
        "nil": [],
        "new": DIRTY_LINES,
    }
    changed_statuses = dict.fromkeys([special_name, "turned", "void"], "changed")
    assert run(updated_files) == {
        "same": "unchanged",
        "nil": "unchanged",
        "new": "added",
        "x=gone": "removed",
        **changed_statuses,
    }
    assert (
        list_part_files(output_dir / "file=same")
        + list_part_files(output_dir / "file=nil")
        == unchanged_parts
    )
    assert sorted(
        collect_tuples(read_output(spark, output_dir, {"file": "STRING"}))
    ) == sorted(
        (name, *line)
        for name, lines in updated_files.items()
        for line in enumerate(sorted_lines(lines), 1)
    )
    assert len(list_entry_names(output_dir)) == len(updated_files) + len(
        ["_manifest", "_SUCCESS", "._SUCCESS.crc"]
    )

    parts = list_part_files(output_dir)
    assert (
        run(updated_files) == dict.fromkeys(updated_files, "unchanged")
        and list_part_files(output_dir) == parts
    )


def test_sync_preserves_unmanaged_files_and_rebuilds_missing_output(run, tmp_path):
    output_dir = tmp_path / "out"
    run({"a": ["1. a"], "b": ["1. b"], "c": ["1. c"]})
    names = "notes.txt", "file=a/notes.txt", "file=unknown/part-linemill-0.txt"
    unmanaged_files = [write_file(output_dir / name, ["only copy"]) for name in names]
    with pytest.raises(ValueError, match="file=a/notes.txt"):
        run({"a": ["2. a"]})
    assert stored_lines(output_dir / "file=b") == ["1. b"]

    (output_dir / "file=c").rename(tmp_path / "lost")
    assert run({"c": ["1. c"]}) == {"a": "removed", "b": "removed", "c": "unchanged"}
    assert all(path.read_text() == "only copy\n" for path in unmanaged_files)
    assert [stored_lines(output_dir / f"file={name}") for name in "abc"] == [
        [],
        [],
        ["1. c"],
    ]


def test_sync_recovers_from_crash_even_if_input_is_reverted(run, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise SimulatedCrash

    run({"a": ["1. a"]})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sync, "_measure", simulate_crash)
        run({"a": ["2. a"], "brief": ["1. b"]})
    assert run({"a": ["1. a"]}) == {"a": "changed", "brief": "removed"}
    assert stored_lines(tmp_path / "out") == ["1. a"]
    assert run({}) == {"a": "removed"} and run({}) == {}


def test_change_detection_trusts_size_and_mtime_only_when_enabled(spark, tmp_path):
    def sync_and_get_statuses(trust_times):
        report_df = sync_sorted_folder(
            spark, tmp_path / "in", tmp_path / "out", trust_times
        )
        return dict(row[:2] for row in collect_tuples(report_df))

    same_metadata_file, touched_file, appended_file = (
        write_file(tmp_path / "in" / name, ["1. a"])
        for name in ("quiet", "touched", "grown")
    )
    sync_and_get_statuses(True)
    original_timestamps = (
        same_metadata_file.stat().st_atime_ns,
        same_metadata_file.stat().st_mtime_ns,
    )
    os.utime(write_file(same_metadata_file, ["2. a"]), ns=original_timestamps)
    touched_file.write_bytes(b"1. a\r\n")
    write_file(appended_file, ["1. a", "2. b"])
    assert sync_and_get_statuses(True) == {
        "quiet": "unchanged",
        "touched": "unchanged",
        "grown": "changed",
    }
    assert sync_and_get_statuses(False) == {
        "quiet": "changed",
        "touched": "unchanged",
        "grown": "unchanged",
    }
