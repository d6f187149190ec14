from __future__ import annotations

from linemill.sources.block_table import BLOCK_KEY, BlockTable
from linemill.sources.filesystem import Location
from linemill.sources.versions import VersionStore
from tests.model import create_df, collect_tuples


def test_deletes_superseded_versions_unless_needed_for_batch_replay(spark, tmp_path):
    def create_blocks_df(*rows):
        return create_df(spark, rows, "upload_id BIGINT, block BIGINT, batch BIGINT")

    table = BlockTable(spark, Location(spark, tmp_path), "batch BIGINT")
    for batch_id, upload_id in enumerate([1, 2, 1, 1]):
        table.write(
            create_blocks_df((upload_id, 0, batch_id)),
            batch_id,
            lambda df: df.select(BLOCK_KEY),
        )
    assert VersionStore(spark, tmp_path / "contents").numbers() == [1, 2, 3]
    assert sorted(
        collect_tuples(table.read(create_blocks_df((1, 0, 0), (2, 0, 0)), before=3))
    ) == [(1, 0, 2), (2, 0, 1)]
