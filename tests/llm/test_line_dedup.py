from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm.line_dedup import (
    drop_repeated_lines,
    edit_distance,
    find_repeated_lines,
    find_exempt_lines,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sample_words,
    with_conflicting_columns,
    split_words,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def deduplicate_lines_brute_force(texts, max_edits, min_words):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = tuple(split_words(line))
            candidates = (
                other for other in seen if min(len(words), len(other)) >= min_words
            )
            if not words or not (
                words in seen
                or any(levenshtein(words, other) <= max_edits for other in candidates)
            ):
                retained_lines.append(line)
            seen.add(words)
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_edit_distance(left, right, limit):
    assert edit_distance(left, right, limit) == min(levenshtein(left, right), limit + 1)


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 8), (1, 8), (1, 2), (2, 6)])
def test_matches_brute_force_on_skewed_lines(spark, no_broadcast, max_edits, min_words):
    rng = random.Random(max_edits)
    originals = [
        sample_words(rng, rng.choice([0, 1, 3, 6, 7, 8, 9, 16]), "abcA")
        for _ in range(40)
    ]

    def generate_line():
        words = rng.choice([originals[0] + list("abcabcab"), *rng.sample(originals, 2)])
        return rng.choice([" ", "\t "]).join(
            apply_random_edits(rng, words, rng.choice([0, 1, 1, 2, 3]), "abcd")
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(80)
    ]
    result_df = drop_repeated_lines(
        create_documents_df(spark, enumerate(texts)), max_edits, min_words
    )
    assert sorted(result_df.collect()) == list(
        deduplicate_lines_brute_force(texts, max_edits, min_words)
    )


def test_shared_deletion_variant_does_not_imply_duplicate(spark):
    lines = [
        "x a b c d e f g h",
        "a b c d e f g h y",
        "a b c d e f g h z",
        "A b  c d e f g h z\r",
    ]
    assert sorted(
        find_repeated_lines(create_documents_df(spark, enumerate(lines))).collect()
    ) == [(2, 0, 1, 0, 1), (3, 0, 2, 0, 0)]


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "new\none\nlast"),
        (8, "new\n\none"),
        (8, "new\n\none"),
        (9, "ab " * 30_001),
    ]
    result_df = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [(*row, 0) for row in enumerate(EDGE_CASE_TEXTS)]
    expected += [(None, "last", 2), (8, "new\n", 1), (8, "new\n", 1), (9, "", 1)]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row[:2], *CONFLICTING_COLUMNS, row[2]) for row in expected
    )


def test_exempt_lines_match_brute_force(spark):
    rng = random.Random(0)
    originals = [sample_words(rng, count % 11, "abcA") for count in range(40)]
    lines = [
        "  ".join(apply_random_edits(rng, rng.choice(originals), 1, "abcd"))
        for _ in range(300)
    ]
    seen, expected = {}, []
    for doc_id, words in enumerate(tuple(split_words(line)) for line in lines):
        if len(words) > 1 and words not in seen:
            candidates = (other for other in seen if min(len(words), len(other)) < 8)
            expected += [
                (doc_id, 0, seen[other], 0, 1)
                for other in candidates
                if levenshtein(words, other) == 1
            ][:1]
            seen[words] = doc_id
    assert (
        sorted(
            find_exempt_lines(
                create_documents_df(spark, enumerate([*lines, *EDGE_CASE_TEXTS]))
            ).collect()
        )
        == expected
    )


def test_exempt_lines_are_retained_and_counted(spark):
    rows = [
        (1, "page 1 of 9\nshare this"),
        (2, "page 2 of 9\nshare this\nown"),
        (3, "page 3 of 9"),
    ]
    result_df = drop_repeated_lines(create_documents_df(spark, rows), count_spared=True)
    assert sorted(result_df.collect()) == [
        (*rows[0], 0, 0),
        (2, "page 2 of 9\nown", 1, 1),
        (*rows[2], 0, 1),
    ]


def test_detects_duplicate_of_last_line_in_large_document(spark):
    rows = [(1, HUGE_TEXT), (2, f"own\n{HUGE_TEXT.rpartition(chr(10))[2]} more")]
    assert sorted(drop_repeated_lines(create_documents_df(spark, rows)).collect()) == [
        (1, HUGE_TEXT, 0),
        (2, "own", 1),
    ]


def test_handles_empty_input(spark):
    assert find_exempt_lines(create_documents_df(spark, [])).collect() == []
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
