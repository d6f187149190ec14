from __future__ import annotations

import pytest

from linemill.session import temporary_settings


@pytest.fixture
def spark(spark):
    """Yield the shared session with few shuffle partitions and small Arrow batches, so tiny datasets fill several of each."""
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with temporary_settings(spark, settings):
        yield spark
