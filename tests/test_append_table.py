from __future__ import annotations

from linemill.sources.append_table import AppendTable
from linemill.sources.versions import VersionStore


def open_table(spark, path):
    return AppendTable(spark, path, "id BIGINT", fan_in=3)


def append_numbers(spark, table, batch_ids):
    for batch_id in batch_ids:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)


def read_sorted_ids(table):
    return sorted(row["id"] for row in table.read().collect())


def test_compaction_limits_directories_read(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert read_sorted_ids(table) == []
    append_numbers(spark, table, range(13))
    assert read_sorted_ids(table) == list(range(13))
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert len(list(tmp_path.glob("version=*"))) == 4


def test_append_is_idempotent_and_allows_gaps_in_batch_ids(spark, tmp_path):
    table = open_table(spark, tmp_path)
    append_numbers(spark, table, [0, 0, 4, 30, 30, 0, 31])
    assert read_sorted_ids(table) == [0, 4, 30, 31]
    assert table.next_batch() == 32


def test_snapshot_remains_readable_after_compaction(spark, tmp_path):
    table = open_table(spark, tmp_path)
    append_numbers(spark, table, range(3))
    snapshot_df = table.read()
    append_numbers(spark, table, [3])
    assert snapshot_df.count() == 3


def test_crash_during_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    append_numbers(spark, open_table(spark, tmp_path), range(3))
    VersionStore(spark, tmp_path).write(spark.range(3, 4), 3)
    VersionStore(spark, tmp_path / "merged-3").write(spark.range(2), 0)
    (tmp_path / "merged-3/version=0000000000/_SUCCESS").unlink()

    reopened_table = open_table(spark, tmp_path)
    assert read_sorted_ids(reopened_table) == [0, 1, 2, 3]
    append_numbers(spark, reopened_table, range(3, 7))
    assert read_sorted_ids(reopened_table) == list(range(7))
    assert (tmp_path / "version=0000000000").exists()
