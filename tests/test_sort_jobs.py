from __future__ import annotations

import random

import pytest

from linemill import (
    VerificationError,
    merge_files,
    merge_sorted,
    read_output,
    sort_and_verify,
    sort_file,
    sort_file_resumable,
    sort_in_place,
    verify_sorted,
)
from linemill.jobs import in_place, resumable
from linemill.jobs.sort import merge_each_folder, estimate_sort_tasks
from linemill.plans.staging import as_named_files
from linemill.sources.parquet import read_table
from tests.awkward import BOM, generate_edge_case_lines
from tests.model import (
    create_df,
    to_local_path,
    list_part_files,
    plans_run,
    rows_shuffled,
    sorted_lines,
    read_dataset_bytes,
    stored_lines,
    collect_tuples,
    write_file,
)

DIRTY_LINES = [
    "0. first",
    *(line or "" for line in generate_edge_case_lines(random.Random(1), 3000)),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def list_entry_names(folder):
    return sorted(path.name for path in folder.iterdir())


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            ["3. C", "1. A", "2. B", "5. E", "4. D"],
            ["1. A", "2. B", "3. C", "4. D", "5. E"],
        ),
        (["1. b", "10. a", "9. a", "9. a"], ["9. a", "9. a", "10. a", "1. b"]),
        (["3. C", "no record here", " +02 .B "], ["2. B", "3. C"]),
        (
            [f"{number}. Line" for number in range(10_000, 0, -1)],
            [f"{number}. Line" for number in range(1, 10_001)],
        ),
        (["junk"], []),
        ([], []),
    ],
    ids=[
        "shuffled",
        "text first",
        "malformed",
        "equal texts",
        "nothing valid",
        "empty",
    ],
)
def test_sort_file_writes_sorted_records_and_reports_counts(
    spark, tmp_path, lines, expected
):
    report = sort_file(spark, write_file(tmp_path / "in.txt", lines), tmp_path / "out")
    assert report == (len(expected), len(lines) - len(expected))
    assert (tmp_path / "out/_SUCCESS").exists() and stored_lines(
        tmp_path / "out"
    ) == expected


def test_sort_orders_across_part_files_and_is_idempotent(spark, tmp_path):
    sort_file(
        spark,
        write_file(tmp_path / "in.txt", DIRTY_LINES),
        tmp_path / "once",
        part_bytes=5000,
    )
    sort_file(spark, tmp_path / "once", tmp_path / "twice", line_sep="\r\n")
    assert len(list_part_files(tmp_path / "once")) > 8
    assert stored_lines(tmp_path / "once") == sorted_lines(DIRTY_LINES)
    assert read_dataset_bytes(tmp_path / "twice") == read_dataset_bytes(
        tmp_path / "once"
    ).replace(b"\n", b"\r\n")
    assert list_entry_names(tmp_path) == ["in.txt", "once", "twice"]


@pytest.mark.parametrize("plain_files", [1, 70])
def test_merges_utf8_utf16_and_utf32_files(spark, tmp_path, plain_files):
    for index in range(plain_files):
        write_file(tmp_path / f"in 100%/{index}", DIRTY_LINES[:9])
    for encoding in ("UTF-16LE", "UTF-32BE"):
        (tmp_path / f"in 100%/[{encoding}]").write_bytes(
            (BOM + "\r\n".join([*DIRTY_LINES[:200], ""])).encode(encoding)
        )
    lines = DIRTY_LINES[:9] * plain_files + DIRTY_LINES[:200] * 3
    report = merge_files(
        spark, [tmp_path / "in 100%", tmp_path / "in 100%/[UTF-16LE]"], tmp_path / "out"
    )
    assert stored_lines(tmp_path / "out") == sorted_lines(lines) and sum(report) == len(
        lines
    )


def test_skewed_run_is_staged_and_merged_across_partitions(spark, tmp_path):
    rows = [
        ("1/long" if index % 2 else f"{index % 3}/{index % 40}", -index, line)
        for index, line in enumerate(DIRTY_LINES)
    ]
    lines_df = create_df(spark, rows, "name STRING, line_no BIGINT, value STRING")
    with plans_run(spark) as plans, as_named_files(lines_df) as runs_dir:
        staged_parts = [
            part.read_bytes().decode("utf-8-sig").split("\n")[:-1]
            for part in list_part_files(to_local_path(runs_dir) / "1/long")
        ]
        merge_each_folder(spark, runs_dir, tmp_path / "out")
    assert (
        sum(staged_parts, []) == DIRTY_LINES[1::2][::-1]
        and max(map(len, staged_parts)) < len(DIRTY_LINES) / 5
    )
    assert not any("Window" in plan or "EvalPython" in plan for plan in plans)
    merged_parts = [
        part.read_bytes().decode().split("\n")[:-1]
        for part in list_part_files(tmp_path / "out/merge_id=1")
    ]
    assert sum(merged_parts, []) == sorted_lines(
        line for name, _, line in rows if name.startswith("1/")
    )
    assert max(map(len, merged_parts)) < len(DIRTY_LINES) / 5


def test_logs_skipped_file(spark, tmp_path, caplog):
    sort_file(
        spark,
        write_file(tmp_path / "in/_hidden.txt", ["1. a"]).parent,
        tmp_path / "out",
    )
    assert "_hidden.txt is not read" in caplog.text


def test_task_count_scales_with_input_and_is_capped_to_keep_part_names_ordered(spark):
    assert [
        estimate_sort_tasks(spark, size) for size in (0, 10**12, 10**14, 10**17)
    ] == [1, 3907, 39_063, 100_000]


def test_rejects_unsafe_paths_before_writing(spark, tmp_path):
    source = write_file(tmp_path / "data/in.txt", ["1. A"])
    folder, link = source.parent, tmp_path / "link"
    link.symlink_to(folder)
    for input_path, output_path in [
        (source, source),
        (source, folder),
        (folder, folder / "out"),
        (source, link),
    ]:
        with pytest.raises(ValueError, match="overlaps"):
            sort_file(spark, input_path, output_path)
    for input_path, output_path in [
        ("", tmp_path / "out"),
        (source, " "),
        (source, None),
    ]:
        with pytest.raises(ValueError, match="blank"):
            sort_file(spark, input_path, output_path)
    with pytest.raises(ValueError, match="part_bytes"):
        sort_file(spark, source, tmp_path / "out", part_bytes=0)
    assert (
        list_entry_names(tmp_path) == ["data", "link"]
        and source.read_text() == "1. A\n"
    )


def test_merge_preserves_duplicates_and_sorts_unsorted_input(spark, tmp_path):
    runs = [["2. A", "1. C"], ["9. B", "junk", "2. A"], []]
    paths = [
        write_file(tmp_path / f"run{index}", run) for index, run in enumerate(runs)
    ]
    assert collect_tuples(merge_sorted(spark, paths)) == [
        (2, "A"),
        (2, "A"),
        (9, "B"),
        (1, "C"),
    ]
    assert collect_tuples(merge_sorted(spark, paths[:1] * 2)) == [
        (2, "A"),
        (2, "A"),
        (1, "C"),
        (1, "C"),
    ]


def test_merge_preserves_output_on_missing_input_and_clears_it_on_empty_list(
    spark, tmp_path
):
    run_path = write_file(tmp_path / "run", ["1. A"])
    merge_files(spark, [run_path], tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="absent"):
        merge_files(spark, [run_path, tmp_path / "absent"], tmp_path / "out")
    with pytest.raises(ValueError, match="must be a list"):
        merge_files(spark, str(run_path), tmp_path / "out")
    assert stored_lines(tmp_path / "out") == ["1. A"]
    merge_files(spark, [], tmp_path / "out")
    assert (tmp_path / "out/_SUCCESS").exists() and stored_lines(tmp_path / "out") == []


def test_sort_and_verify_writes_verified_marker(spark, tmp_path):
    stats_df = sort_and_verify(
        spark, write_file(tmp_path / "in", ["2. b", "junk", "1. a"]), tmp_path / "out"
    )
    assert [row[:4] for row in collect_tuples(stats_df)] == [
        ("input", 3, 2, 1),
        ("output", 2, 2, 0),
    ]
    assert (tmp_path / "out/_VERIFIED").exists()


@pytest.mark.parametrize(
    ("parts", "fault"),
    [
        ([["2. b"], ["1. a"]], "is out of order"),
        ([["1. a"], ["junk", "2. b"]], "has malformed lines"),
        ([["1. a"], []], "has lost or gained records"),
        ([["1. a"], ["3. b"]], "has other records"),
    ],
)
def test_verification_detects_corrupt_output(spark, tmp_path, parts, fault):
    for index, lines in enumerate(parts):
        write_file(tmp_path / f"out/part-{index}", lines)
    with pytest.raises(VerificationError, match=fault):
        verify_sorted(
            spark, write_file(tmp_path / "in", ["2. b", "1. a"]), tmp_path / "out"
        )


def test_sort_in_place_leaves_only_sorted_data(spark, tmp_path):
    source = write_file(tmp_path / "data/old.txt", DIRTY_LINES)
    for input_lines in (DIRTY_LINES, sorted_lines(DIRTY_LINES)):
        with rows_shuffled(spark) as shuffle_counts:
            sort_in_place(spark, source.parent)
        assert stored_lines(source.parent) == sorted_lines(DIRTY_LINES) and sum(
            shuffle_counts
        ) == len(input_lines)
        assert list_entry_names(tmp_path) == ["data"] and not source.exists()
        assert all(path.is_file() for path in source.parent.iterdir())


def test_sort_in_place_rejects_folder_with_hidden_files(spark, tmp_path):
    files = [
        write_file(tmp_path / "data" / name, ["1. a"])
        for name in ("a.txt", "_b.txt", "_old/c.txt", "sub/.d")
    ]
    with pytest.raises(ValueError, match="_b.txt, _old/c.txt, sub/.d"):
        sort_in_place(spark, tmp_path / "data")
    assert all(file.exists() for file in files) and list_entry_names(tmp_path) == [
        "data"
    ]


@pytest.mark.parametrize(
    "name", ["_backup", "_temporary", ".old", "sub/_index", "b.txt._COPYING_"]
)
def test_sort_in_place_rejects_linemill_output_under_ignored_paths(
    spark, tmp_path, name
):
    folder = write_file(tmp_path / "data/a.txt", ["2. b", "1. a"]).parent
    sort_file(spark, folder / "a.txt", folder / name)
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match=f"not read: {name}/part-linemill"):
        sort_in_place(spark, folder)
    assert (
        sorted(tmp_path.rglob("*")) == paths_before
        and (folder / "a.txt").read_text() == "2. b\n1. a\n"
    )


def test_sort_in_place_preserves_concurrently_added_file(spark, tmp_path, monkeypatch):
    folder = write_file(tmp_path / "data/a.txt", ["2. b", "1. a"]).parent
    original_sort_into = in_place.sort_into
    monkeypatch.setattr(
        in_place,
        "sort_into",
        lambda *args: (
            original_sort_into(*args),
            write_file(folder / "late", ["3. c"]),
        ),
    )
    with pytest.raises(RuntimeError, match="changed while"):
        sort_in_place(spark, folder)
    assert list_entry_names(folder) == ["a.txt", "late"] and list_entry_names(
        tmp_path
    ) == ["data"]


def test_sort_in_place_overwrites_stale_staging_files(spark, tmp_path, small_splits):
    write_file(
        tmp_path / ".data.txt.linemill-sorted/_temporary/0/part-linemill-00000.txt",
        ["1. left by a crash"],
    )
    sort_in_place(spark, write_file(tmp_path / "data.txt", DIRTY_LINES[:400]))
    assert stored_lines(tmp_path / "data.txt") == sorted_lines(
        DIRTY_LINES[:400]
    ) and list_entry_names(tmp_path) == ["data.txt"]


def test_sort_in_place_preserves_source_on_sort_failure(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    source = write_file(tmp_path / "data/old.txt", ["2. b", "1. a"])
    monkeypatch.setattr(in_place, "sort_into", crash)
    with pytest.raises(SimulatedCrash):
        sort_in_place(spark, source.parent)
    assert (
        list_entry_names(tmp_path) == ["data"] and source.read_text() == "2. b\n1. a\n"
    )


def test_sort_in_place_recovers_from_crash_during_publish(spark, tmp_path, monkeypatch):
    source = write_file(tmp_path / "data/old.txt", DIRTY_LINES)

    def truncate_source_and_crash(*_):
        source.write_text("")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(in_place, "copy_parts", truncate_source_and_crash)
        sort_in_place(spark, source.parent)

    source.write_text("1. added after the stop\n")
    with pytest.raises(RuntimeError, match="gained records"):
        sort_in_place(spark, source.parent)

    source.write_text("")
    sort_in_place(spark, source.parent)
    assert stored_lines(source.parent) == sorted_lines(
        DIRTY_LINES
    ) and list_entry_names(tmp_path) == ["data"]

    write_file(source, ["1. added after the recovery"])
    sort_in_place(spark, source.parent)
    assert stored_lines(source.parent) == sorted_lines(
        [*DIRTY_LINES, "1. added after the recovery"]
    )


def test_resumable_sort_resumes_only_unfinished_ranges(spark, tmp_path):
    source = write_file(tmp_path / "in", DIRTY_LINES)
    output = tmp_path / "out"
    partial_dir = tmp_path / "out.partial"

    assert not sort_file_resumable(spark, source, output, ranges=5, stop_after=2)
    assert not output.exists()
    completed_parts = {
        part.name
        for range_id in (0, 1)
        for part in list_part_files(partial_dir / f"range={range_id:010d}")
    }
    write_file(
        partial_dir / "range=0000000002/part-00000-half-written.txt",
        ["1. left by a crash"],
    )
    with pytest.raises(FileExistsError, match="other arguments"):
        sort_file_resumable(spark, source, output, ranges=6)

    assert sort_file_resumable(spark, source, output, ranges=5)
    assert stored_lines(output) == sorted_lines(DIRTY_LINES)
    assert resumable.finished_pieces(spark, output) == {0: 1, 1: 1, 2: 2, 3: 2, 4: 2}
    parts = list_part_files(output)
    assert completed_parts < {part.name for part in parts}

    assert sort_file_resumable(spark, source, output, ranges=5)
    assert list_part_files(output) == parts and list_entry_names(tmp_path) == [
        "in",
        "out",
    ]
    assert sorted(collect_tuples(read_output(spark, output))) == list(
        enumerate(sorted_lines(DIRTY_LINES), 1)
    )

    write_file(source, ["1. other input"])
    with pytest.raises(FileExistsError, match="other input"):
        sort_file_resumable(spark, source, output, ranges=5)


def test_resumable_sort_skips_rescan_after_crash_and_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    source = write_file(tmp_path / "unsorted/a", DIRTY_LINES)
    output = tmp_path / "out"
    sort_file_resumable(spark, source.parent, output, ranges=3, stop_after=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(resumable, "replace_with_lines", crash)
        sort_file_resumable(spark, source.parent, output, ranges=3)
    with plans_run(spark) as plans:
        assert sort_file_resumable(spark, source.parent, output, ranges=3)
    assert plans and not any(str(source.parent) in plan for plan in plans)
    assert stored_lines(output) == sorted_lines(DIRTY_LINES) and list_entry_names(
        tmp_path
    ) == ["out", "unsorted"]

    write_file(source, reversed(DIRTY_LINES))
    with pytest.raises(FileExistsError, match="other input"):
        sort_file_resumable(spark, source.parent, output, ranges=3)


def test_resumable_sort_balances_ranges_with_long_common_prefix(spark, tmp_path):
    lines = [
        f"{number}. https://example.org/{'folder/' * 60}{number * 7919 % 4000}"
        for number in range(4000)
    ]
    sort_file_resumable(
        spark,
        write_file(tmp_path / "in", lines),
        tmp_path / "out",
        ranges=4,
        stop_after=1,
    )
    sizes = [
        len(stored_lines(bucket))
        for bucket in tmp_path.glob("out.partial/range=*/unsorted=*")
    ]
    assert len(sizes) == 4 and sum(sizes) == 4000 and max(sizes) < 1400


def test_resumable_sort_checkpoints_only_last_range(spark, tmp_path, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = resumable.checkpoint
    monkeypatch.setattr(
        resumable,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    assert sort_file_resumable(
        spark, write_file(tmp_path / "in", DIRTY_LINES), tmp_path / "out", ranges=4
    )
    assert [df.count() for df in checkpointed_dfs] == [
        len(stored_lines(tmp_path / "out/range=0000000003"))
    ]
    assert stored_lines(tmp_path / "out") == sorted_lines(DIRTY_LINES) and not list(
        tmp_path.rglob("unsorted=*")
    )


@pytest.mark.parametrize("finished", [0, 1, 2])
def test_resumable_sort_recovers_from_partial_range_write(
    spark, tmp_path, monkeypatch, finished
):
    source = write_file(tmp_path / "raw/a", DIRTY_LINES)
    output = tmp_path / "out"
    original_write = resumable.replace_with_lines

    def write_partial_and_crash(lines_df, folder):
        original_write(lines_df.limit(5), folder)
        raise SimulatedCrash

    sort_file_resumable(spark, source, output, ranges=3, stop_after=finished)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(resumable, "replace_with_lines", write_partial_and_crash)
        sort_file_resumable(spark, source, output, ranges=3)
    with plans_run(spark) as plans:
        assert sort_file_resumable(spark, source, output, ranges=3)
    assert any(str(source) in plan for plan in plans) == (finished == 2)
    assert stored_lines(output) == sorted_lines(DIRTY_LINES) and list_entry_names(
        tmp_path
    ) == ["out", "raw"]


def test_resumable_sort_without_valid_records_writes_empty_output(spark, tmp_path):
    assert sort_file_resumable(
        spark, write_file(tmp_path / "in", ["junk"]), tmp_path / "out", ranges=2
    )
    assert stored_lines(tmp_path / "out") == []
