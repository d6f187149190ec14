from __future__ import annotations

import platform

import pytest

from linemill.session import trim_native_memory


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only the GNU allocator can be trimmed"
)
def test_native_memory_can_be_trimmed_between_jobs(spark):
    assert trim_native_memory(spark)
    assert spark.range(3).count() == 3
