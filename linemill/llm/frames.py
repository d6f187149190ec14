"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, lit, struct, xxhash64

from linemill.llm.arrays import SLICE_BYTES, text_slices
from linemill.operators.joins import salted_join, split_by_bloom_filter
from linemill.operators.plan_facts import get_broadcast_threshold
from linemill.session import temporary_settings, trim_native_memory
from linemill.sources.workspace import checkpoint

# Upper bound on the size of a numeric or digest field in a broadcast row, and on the overhead of a string field.
_FIELD_BYTES = 32


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and immediately delete its upstream shuffle files.

    An operator runs dozens of these steps, so each starts by releasing the native memory freed by earlier ones.
    """
    trim_native_memory(df.sparkSession)
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return checkpoint(df.select("*"))


def text_digest(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key. Nulls are treated as empty."""
    text = coalesce(text, lit(""))
    return struct(
        xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low")
    ).alias("digest")


def nest_documents(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text ``digest``, nesting all columns in a ``row`` struct to avoid name collisions."""
    return documents.select("doc_id", text_digest(), struct("*").alias("row"))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, about ``slice_bytes`` at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_in_slices, result_type)("text")


def sparse_left_join(rows: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join, using a Bloom filter to shuffle only the rows that may match. Both sides are read more than once."""
    candidates, unmatched = split_by_bloom_filter(rows, facts, on)
    return candidates.join(facts, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def spread_join(
    rows: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, with materialized ``facts``. Both sides are read more than once.

    The size of ``facts`` is measured because Spark cannot estimate task-generated data. It is broadcast if it fits
    the session's threshold. Otherwise a salted join shuffles both sides and splits hot keys across tasks.
    """
    length_terms = (
        f"+ nvl(octet_length({name}), 0)"
        for name, dtype in facts.dtypes
        if dtype in ("string", "binary")
    )
    (byte_count,) = facts.selectExpr(
        f"nvl(sum({_FIELD_BYTES * len(facts.columns)}L {' '.join(length_terms)}), 0)"
    ).first()
    if byte_count <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(facts), list(on), how)
    return salted_join(rows, facts, on, how)
