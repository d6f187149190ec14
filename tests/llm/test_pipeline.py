from __future__ import annotations

import os
import random
import shutil
from itertools import batched

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linemill.llm.tables import SCHEMAS, table
from tests.llm.corpus import (
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    sample_words,
    with_conflicting_columns,
)

FIRST_INJECTED_ID = 10**6


def test_each_stage_removes_only_its_target_documents(spark, medium_tables, tmp_path):
    documents, labels = (
        pq.read_table(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_docs = documents.join(labels, "doc_id")
    non_toxic_words = sorted(
        {
            word
            for row in labelled_docs.to_pylist()
            if row["toxic"] == 0
            for word in row["text"].split()[:3]
        }
    )
    rng = random.Random(0)
    benchmark_text = pq.read_table(f"{medium_tables}/benchmark.parquet")["text"][
        0
    ].as_py()
    clean_text, long_text, unique_line, filler = (
        " ".join(sample_words(rng, count, non_toxic_words))
        for count in (60, 200, 30, 30)
    )
    texts = {
        "clean": clean_text,
        "long": long_text,
        # Synthetic toxic example written for this test.
        "toxic": "you pathetic worthless idiot, you stupid clown",
        "copy": clean_text,
        "shares a line": f"{unique_line}\n{clean_text} more",
        "near copy": f"two more {long_text} words here",
        "leak": f"{filler} {' '.join(benchmark_text.split())} {filler}",
        **{f"odd {i}": text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    injected_rows = [
        (FIRST_INJECTED_ID + i, text, None, name, len(text or ""))
        for i, (name, text) in enumerate(texts.items())
    ]
    documents_df = spark.createDataFrame(injected_rows, SCHEMAS["documents"])
    documents_df = with_conflicting_columns(documents_df).selectExpr(
        "*", "1 AS lines_removed"
    )

    expected_dtypes, remaining_names, removed_by_stage = (
        documents_df.dtypes,
        set(texts),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, medium_tables).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        retained_rows = {row["source"]: row for row in documents_df.collect()}
        removed_by_stage[name], remaining_names = remaining_names - set(
            retained_rows
        ), set(retained_rows)
        assert documents_df.dtypes == expected_dtypes
    assert list(removed_by_stage) == [
        "toxicity",
        "line_dedup",
        "near_duplicates",
        "decontamination",
    ]
    assert list(removed_by_stage.values()) == [
        {"toxic"},
        {"copy"},
        {"near copy"},
        {"leak"},
    ]
    expected = {name: texts[name] for name in remaining_names} | {
        "shares a line": unique_line
    }
    assert {
        name: (row["text"], row["n_chars"]) for name, row in retained_rows.items()
    } == {name: (text, len(text or "")) for name, text in expected.items()}
    packed_rows = corpus_pipeline.pack(spark, documents_df, medium_tables).collect()
    assert {row["doc_id"] for row in packed_rows} == {
        row["doc_id"] for row in retained_rows.values()
    }


def test_removes_near_duplicates_contamination_and_duplicate_rows_after_line_dedup(
    spark, tmp_path
):
    rng = random.Random(0)
    original, unique_words, duplicate_id_words, benchmark_words = (
        sample_words(rng, count) for count in (200, 30, 30, 20)
    )
    near_duplicate = [
        "changed" if i in (33, 36) else word for i, word in enumerate(original)
    ]

    def wrap_lines(words):
        return "\n".join(map(" ".join, batched(words, 10)))

    texts = [
        original,
        near_duplicate,
        benchmark_words[:10],
        benchmark_words + sample_words(rng, 10),
        original[:20] + unique_words,
    ]
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in enumerate([*map(wrap_lines, texts), HUGE_TEXT])
    ]
    tables = {
        "documents": rows,
        "benchmark": [(0, " ".join(benchmark_words))],
        "labels": [],
    }
    for name, table_rows in tables.items():
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    documents_df = spark.createDataFrame(
        [*rows, rows[0], (1, wrap_lines(duplicate_id_words), None, None, 0)],
        SCHEMAS["documents"],
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(
            row["doc_id"]
            for row in documents_df.collect()
            if name != "packing" or row["piece"] == 0
        )
    assert list(ids_by_stage.values()) == [
        *[[0, 0, 1, 1, 2, 3, 4, 5]] * 2,
        [0, 1, 2, 3, 4, 5],
        *[[0, 1, 2, 4, 5]] * 2,
    ]
    retained_texts = (
        pq.read_table(tmp_path / "decontamination")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert retained_texts == [
        *map(
            wrap_lines,
            [original, duplicate_id_words, benchmark_words[:10], unique_words],
        ),
        HUGE_TEXT,
    ]
    duplicates_df = spark.createDataFrame([rows[2]] * 2, SCHEMAS["documents"])
    assert corpus_pipeline.pack(spark, duplicates_df, str(tmp_path)).count() == 2


def create_documents_table(spark, data_dir, texts):
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return table(spark, str(data_dir), "documents")


def test_removes_near_duplicates_created_by_line_dedup(spark, tmp_path):
    rng = random.Random(0)
    header, footer, body = (" ".join(sample_words(rng, 100)) for _ in range(3))
    texts = [
        f"{header}\n{footer}",
        f"{header}\n{body}",
        f"{body} and three more\n{footer}",
    ]
    cleaned_df = corpus_pipeline.remove_repeated_lines(
        spark, create_documents_table(spark, tmp_path, texts), str(tmp_path)
    )
    cleaned_df.write.parquet(str(tmp_path / "cleaned"))
    result_df = corpus_pipeline.remove_near_duplicates(
        spark, spark.read.parquet(str(tmp_path / "cleaned")), str(tmp_path)
    )
    assert pq.read_table(tmp_path / "cleaned").num_rows == 3
    assert sorted(row[:2] for row in result_df.collect()) == [(0, texts[0]), (1, body)]


def test_previously_dropped_document_does_not_link_near_duplicate_groups(
    spark, tmp_path
):
    words = sample_words(random.Random(0), 240)
    documents_df = create_documents_table(
        spark, tmp_path, [" ".join(words[start : start + 200]) for start in (0, 20, 40)]
    )
    result_df = corpus_pipeline.remove_near_duplicates(
        spark, documents_df.filter("doc_id != 1"), str(tmp_path)
    )
    assert sorted(row["doc_id"] for row in result_df.collect()) == [0, 2]


def test_pipeline_retains_most_documents(spark, medium_tables):
    assert (
        700
        < corpus_pipeline.run(spark, medium_tables).filter("piece = 0").count()
        < 900
    )


def test_empty_tables_produce_no_sequences(spark, small_tables, tmp_path):
    for name in SCHEMAS:
        table(spark, small_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resume_skips_completed_stages_unless_input_changed(
    spark, small_tables, tmp_path, monkeypatch
):
    for name in SCHEMAS:
        shutil.copyfile(f"{small_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    conditions = {"even": "doc_id % 2 = 0", "small": "raise_error('stopped') IS NULL"}
    started_stages = []

    def create_stage(name):
        def run_stage(spark, documents_df, sf_dir):
            started_stages.append(name)
            return documents_df.filter(conditions[name])

        return name, run_stage

    def run_and_collect_ids():
        result_df = corpus_pipeline.run_resumably(
            spark, str(tmp_path), tmp_path / "work"
        )
        return sorted(row["doc_id"] for row in result_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [create_stage(name) for name in conditions]
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    conditions["small"] = "doc_id BETWEEN 1 AND 6"
    assert run_and_collect_ids() == [2, 4, 6] and started_stages == [
        "even",
        "small",
        "small",
    ]
    os.utime(tmp_path / "labels.parquet", (0, 0))
    assert run_and_collect_ids() == [2, 4, 6] and started_stages[3:] == [
        "even",
        "small",
    ]
