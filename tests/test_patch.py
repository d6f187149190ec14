from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from linemill import VerificationError, apply_patch, make_patch
from linemill.jobs.edits import LineTable
from linemill.session import temporary_settings
from tests.awkward import generate_edge_case_lines
from tests.model import (
    list_part_files,
    rows_shuffled,
    sorted_lines,
    stored_lines,
    collect_tuples,
    write_file,
)

OLD_LINES = sorted_lines(
    generate_edge_case_lines(random.Random(1), 600) + ["7. often"] * 300 + ["8. seldom"]
)
NEW_LINES = sorted_lines(
    OLD_LINES[5:-5:2]
    + generate_edge_case_lines(random.Random(2), 99)
    + ["8. seldom"] * 400
    + ["-9. ", "9. ￿" * 9]
)


def write_dataset(folder, lines, num_parts=3):
    lines_per_part = len(lines) // num_parts + 1
    for part in range(num_parts):
        write_file(
            folder / f"part-{part}.txt", lines[part * lines_per_part :][:lines_per_part]
        )
    return folder


def make_patch_from_lines(spark, folder, old, new):
    version_paths = write_dataset(folder / "old", old), write_dataset(
        folder / "new", new, 2
    )
    return make_patch(spark, *version_paths, folder / "patch")


@pytest.mark.parametrize("threshold", ["10MB", -1], ids=["where read", "by sorting"])
def test_apply_patch_produces_new_version_and_is_idempotent(spark, tmp_path, threshold):
    changes = sorted(
        collect_tuples(make_patch_from_lines(spark, tmp_path, OLD_LINES, NEW_LINES))
    )
    removed = {line_no for action, line_no, _ in changes if action == "remove"}
    patched_lines = [
        line for line_no, line in enumerate(OLD_LINES, 1) if line_no not in removed
    ]
    for _, line_no, value in changes[: -len(removed)]:
        patched_lines.insert(line_no - 1, value)
    assert patched_lines == NEW_LINES

    target = write_dataset(tmp_path / "elsewhere/copy", OLD_LINES, 5)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            apply_patch(spark, tmp_path / "patch", target)
            and stored_lines(target) == NEW_LINES
        )
    parts = list_part_files(target)
    assert (
        not apply_patch(spark, tmp_path / "patch", target)
        and list_part_files(target) == parts
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [([], OLD_LINES[:9]), (OLD_LINES[:9], []), (OLD_LINES[:9], OLD_LINES[:9])],
    ids=["from", "to", "same"],
)
def test_empty_versions_and_empty_patches(spark, tmp_path, old, new):
    assert make_patch_from_lines(spark, tmp_path, old, new).count() == abs(
        len(old) - len(new)
    )
    assert apply_patch(spark, tmp_path / "patch", tmp_path / "old") == (old != new)
    assert stored_lines(tmp_path / "old") == new


def test_small_patch_shuffles_few_rows(spark, tmp_path):
    old = [f"{number}. line" for number in range(60_000)]
    new = [*old[:9], *old[10:], "1. more"]
    with rows_shuffled(spark) as shuffle_counts:
        changes = sorted(
            collect_tuples(make_patch_from_lines(spark, tmp_path, old, new))
        )
        apply_patch(spark, tmp_path / "patch", tmp_path / "old")
    assert (
        changes == [("add", 60_000, "1. more"), ("remove", 10, "9. line")]
        and stored_lines(tmp_path / "old") == new
    )
    assert sum(shuffle_counts) < len(old) / 10


def test_patch_without_broadcast_shuffles_target_once(spark, tmp_path, no_broadcast):
    old = [f"{number}. line" for number in range(20_000)]
    new = [*old[:9], *old[10:], "1. more"]
    make_patch_from_lines(spark, tmp_path, old, new)
    with rows_shuffled(spark) as shuffle_counts:
        apply_patch(spark, tmp_path / "patch", tmp_path / "old")
    assert stored_lines(tmp_path / "old") == new and sum(shuffle_counts) < 1.1 * len(
        old
    )


def test_edits_without_broadcast_shuffle_few_base_rows(spark, tmp_path, no_broadcast):
    table = LineTable(spark, tmp_path)
    lines_df = spark.range(20_000).selectExpr(
        "1L AS file_id", "id AS line_no", "'1. old' AS value"
    )
    edit_exprs = (
        "line_no AS edit_id",
        "file_id",
        "line_no",
        "'put' AS edit_kind",
        "'2. new' AS value",
        "now() AS edited_at",
    )
    table.create(lines_df)
    table.apply(lines_df.filter("line_no < 10").selectExpr(*edit_exprs))
    with rows_shuffled(spark) as shuffle_counts:
        counts = dict(collect_tuples(table.lines().groupBy("value").count()))
    assert counts == {"1. old": 19_990, "2. new": 10} and sum(shuffle_counts) < 1_000


def test_mismatched_target_or_corrupt_patch_leaves_data_unchanged(spark, tmp_path):
    make_patch_from_lines(spark, tmp_path, ["1. a", "2. b"], ["1. a", "3. c"])
    mismatched_target = write_dataset(tmp_path / "copies/other", ["2. b", "1. a"])
    with pytest.raises(ValueError, match="neither"):
        apply_patch(spark, tmp_path / "patch", mismatched_target)

    # Deliberately corrupt the patch by dropping its first row.
    corrupt_patch = write_file(tmp_path / "damaged/_SUCCESS", []).parent
    (corrupt_patch / "_patch.json").write_bytes(
        (tmp_path / "patch/_patch.json").read_bytes()
    )
    pq.write_table(
        pq.read_table(tmp_path / "patch")[1:], corrupt_patch / "part-0.parquet"
    )
    target = write_dataset(tmp_path / "copies/copy", ["1. a", "2. b"])
    with pytest.raises(VerificationError, match="does not lead"):
        apply_patch(spark, corrupt_patch, target)
    assert stored_lines(target) == ["1. a", "2. b"] and sorted(
        target.parent.iterdir()
    ) == [target, mismatched_target]


@pytest.mark.parametrize(
    "new", [["2. b", "1. a"], ["1. a", "2. b", "1. a"], ["1. a", "junk"]]
)
def test_make_patch_rejects_version_detected_as_unsorted(spark, tmp_path, new):
    with pytest.raises(ValueError, match="not sorted"):
        make_patch_from_lines(spark, tmp_path, ["1. a", "2. b"], new)
    assert not (tmp_path / "patch").exists()
