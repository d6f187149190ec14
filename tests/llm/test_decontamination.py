from __future__ import annotations

import random
from collections import Counter

import pytest

from linemill.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    sample_words,
    with_conflicting_columns,
)

# Synthetic test data.
BENCHMARK_ITEM = "Which of the seven rivers of Ortania is longest, and through how many towns does it flow?"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run the seed join as both a broadcast join (small benchmark) and a shuffle join (large benchmark)."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id BIGINT, text STRING")


def overlaps(doc_words, item_words):
    matches = {
        (doc_pos - item_pos, item_pos)
        for doc_pos, doc_word in enumerate(doc_words)
        for item_pos, item_word in enumerate(item_words)
        if doc_word == item_word
    }
    max_matches = max(
        (
            sum((offset, start + i) in matches for i in range(15))
            for offset, start in matches
        ),
        default=0,
    )
    window_size = min(15, len(item_words))
    return max_matches >= window_size - (window_size // 5 if window_size >= 8 else 0)


def test_matches_brute_force_on_leaks_with_substituted_words(spark, either_join):
    rng = random.Random(0)
    items = [
        sample_words(rng, count)
        for count in (1, 3, 7, 8, 9, 10, 11, 12, 13, 14, 15, 20, 40)
    ]
    documents = []
    for _ in range(600):
        item, noise_rate = rng.choice([items[-1], *rng.sample(items, 2)]), rng.choice(
            [0, 0.1, 0.2, 0.35]
        )
        leaked_words = [
            "other" if rng.random() < noise_rate else word
            for word in item[rng.choice([0, 0, 2, 25]) :]
        ]
        documents.append(
            sample_words(rng, rng.choice([0, 20]))
            + leaked_words
            + sample_words(rng, rng.choice([0, 20]))
        )
    actual = flag_contaminated(
        create_documents_df(spark, enumerate(map(" ".join, documents))),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(words, item)]
        for words in documents
    ]
    assert [row[2:] for row in sorted(actual.collect())] == [
        (bool(item_ids), item_ids) for item_ids in expected
    ]
    assert 150 < sum(map(bool, expected)) < 450


def test_spans_locate_leaks_ignoring_case_and_punctuation(spark, either_join):
    variant = (
        BENCHMARK_ITEM.upper()
        .replace(",", " -\n")
        .replace("ORTANIA", "ELSEWHERE")
        .rstrip("?")
    )
    text = f"Ünï \U0001f9ed {BENCHMARK_ITEM} Words between the two. {variant}"
    spans = benchmark_overlaps(
        create_documents_df(spark, [(1, text)] * 2),
        create_benchmark_df(spark, [(7, BENCHMARK_ITEM)]),
    ).collect()
    assert [(*span[:2], text[span.start : span.end]) for span in sorted(spans)] == [
        (1, 7, BENCHMARK_ITEM[:-1]),
        (1, 7, variant),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, either_join):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS[:-1]), (None, "clean"), (3, "one")]
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (8, f"{HUGE_TEXT} {BENCHMARK_ITEM}"),
        (9, EDGE_CASE_TEXTS[-1]),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one clean"),
            (4, "ab " * 40),
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    actual = drop_contaminated(documents, with_conflicting_columns(benchmark)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_short_items_and_scripts_without_spaces(spark):
    # All of these texts are synthetic.
    short_item = "Name the longest river of old Ortania."
    twelve_word_item = "Say how many small towns lie along the longest river of Ortania"
    chinese = "奥塔尼亚的七条河流中哪一条最长，它流经多少个城镇？\U00020000"
    thai = "แม่น้ำสายใดยาวที่สุดในออร์ทาเนีย"
    item_ids_by_text = {
        f"Quiz: {short_item} Good luck": [0],
        short_item.replace("old", "new"): [],
        f"Now {twelve_word_item.replace('lie', 'stand')} and stop": [1],
        twelve_word_item.replace("lie", "stand")
        .replace("small", "big")
        .replace("river", "road"): [],
        f"第一题{chinese}答案在后面": [2],
        f"第一题{chinese.replace('七', '八').replace('多', '几')}": [2],
        "奥塔尼亚的城镇都很小，河流也不长。": [],
        f"คำถาม{thai}ครับ": [3],
    }
    benchmark = create_benchmark_df(
        spark, enumerate([short_item, twelve_word_item, chinese, thai])
    )
    actual = flag_contaminated(
        create_documents_df(spark, enumerate(item_ids_by_text)), benchmark
    )
    assert {
        row["text"]: row["item_ids"] for row in actual.collect()
    } == item_ids_by_text


def test_finds_passage_shared_by_many_documents_and_items(spark, either_join):
    rng = random.Random(0)
    texts = [
        text
        for _ in range(100)
        for text in (
            BENCHMARK_ITEM,
            f"{' '.join(sample_words(rng, 20))} {BENCHMARK_ITEM}",
            "a clean text",
        )
    ]
    items = [f"{BENCHMARK_ITEM} {' '.join(sample_words(rng, 5))}" for _ in range(8)]
    spans = benchmark_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    ).collect()
    expected_spans = [
        (doc_id, text.index(BENCHMARK_ITEM), len(text) - 1)
        for doc_id, text in enumerate(texts)
        if BENCHMARK_ITEM in text
    ]
    assert sorted(spans) == [
        (doc_id, item_id, *offsets)
        for doc_id, *offsets in expected_spans
        for item_id in range(8)
    ]


def test_empty_tables(spark, either_join):
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )
    actual = flag_contaminated(
        create_documents_df(spark, [(1, BENCHMARK_ITEM)]),
        create_benchmark_df(spark, []),
    )
    assert actual.collect() == [(1, BENCHMARK_ITEM, False, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))
