"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linemill.llm.tables import SCHEMAS

VOCABULARY = [
    "".join(parts)
    for parts in product(
        "bdfgklmnprst", "aeiouéü", ("", "n", "sch", "tionale"), ("", "ra")
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï cödé \U0001f9ed x\x00y",
    "x" * 70_000,
    "ab " * 30_000,
]

# About 4 MB of text with twelve words per line. Every word is unique.
HUGE_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(12)) for line in range(40_000)
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row digest rank key id version size length shard _word _bits _chunk component gone lines own a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def sample_words(
    rng: random.Random, count: int, vocabulary: Sequence[str] = VOCABULARY
) -> list[str]:
    return rng.choices(vocabulary, k=count)


def apply_random_edits(
    rng: random.Random,
    words: Sequence[str],
    edit_count: int,
    vocabulary: Sequence[str] = VOCABULARY,
) -> list[str]:
    """Return a copy of ``words`` with ``edit_count`` random insertions, deletions or substitutions applied."""
    words = list(words)
    for _ in range(edit_count):
        position, (delete_count, insert_count) = rng.randrange(
            len(words) + 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + delete_count] = sample_words(
            rng, insert_count, vocabulary
        )
    return words


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id BIGINT, text STRING{schema_suffix}"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def run_reference_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
