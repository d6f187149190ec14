"""Tests for line parsing and formatting. The malformed lines are synthetic test data."""

from __future__ import annotations

import random

from linemill import drop_malformed, format_records, parse_records, valid_records
from linemill.functions.lines import WHITE_SPACE, malformed_reason
from tests.model import (
    MAX_LONG,
    MIN_LONG,
    create_df,
    parse,
    get_physical_plan,
    collect_tuples,
)

VALID = {
    "123. Apple": (123, "Apple"),
    "1.Apple": (1, "Apple"),
    "3.14 is pi": (3, "14 is pi"),
    "1. a.  b.": (1, "a.  b."),
    "5..": (5, "."),
    "5. ": (5, ""),
    "5.\x85": (5, ""),
    " +007 .x ": (7, "x"),
    "-0. x": (0, "x"),
    "\t-3\t. x": (-3, "x"),
    "5 \0\0. x": (5, "x"),
    "0" * 40 + "1. x": (1, "x"),
    f"1.{WHITE_SPACE}x{WHITE_SPACE}": (1, "x"),
    "1. \x1fx\N{ZERO WIDTH SPACE}": (1, "\x1fx\N{ZERO WIDTH SPACE}"),
    f"{MAX_LONG}. max": (MAX_LONG, "max"),
    f"{MIN_LONG}. min": (MIN_LONG, "min"),
}

MALFORMED = {
    "blank": [None, "", " \t", WHITE_SPACE],
    "no_dot": ["42", "\0"],
    "ends_at_dot": ["5.", ".", "x."],
    "bad_number": [
        *(
            ". x",
            "x1. x",
            "1,000. x",
            "1e3. x",
            "- 5. x",
            "+. x",
            "5\0 . x",
            "\x015. x",
            "\xa05. x",
        ),
        "\N{FULLWIDTH DIGIT FIVE}. x",
    ],
    "overflow": [f"{MAX_LONG + 1}. x", f"{MIN_LONG - 1}. x"],
}


def test_parses_valid_lines_and_flags_malformed_lines_with_reason(spark):
    reasons = {line: reason for reason, lines in MALFORMED.items() for line in lines}
    lines_df = create_df(
        spark, [(line, line) for line in [*VALID, *reasons]], "raw STRING, value STRING"
    )
    actual = {
        raw: tuple(rest)
        for raw, *rest in parse_records(lines_df)
        .selectExpr("*", malformed_reason("raw"))
        .collect()
    }
    assert actual == {
        **{line: (True, *record, None) for line, record in VALID.items()},
        **{line: (False, None, None, reason) for line, reason in reasons.items()},
    }


def test_parsing_random_lines_matches_python_reference(spark):
    rng = random.Random(5)
    tokens = [
        *"0119...+-  \t\0x\x1f\x7f\x85\xa0",
        "922337203685477580",
        "\N{COMPASS}",
        "\N{LINE SEPARATOR}",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(20_000)]
    lines_df = create_df(spark, enumerate(values), "id BIGINT, value STRING")
    expected = [
        (index, *parse(value)) for index, value in enumerate(values) if parse(value)
    ]
    assert len(expected) > 500
    assert sorted(collect_tuples(valid_records(lines_df))) == expected
    assert sorted(collect_tuples(drop_malformed(parse_records(lines_df)))) == expected


def test_preserves_extra_columns_with_special_characters_in_names(spark):
    lines_df = spark.sql("SELECT 1 AS `a.b`, ' +2.x' AS `the line`")
    formatted_df = format_records(drop_malformed(parse_records(lines_df, "the line")))
    assert (formatted_df.columns, collect_tuples(formatted_df)) == (
        ["a.b", "value"],
        [(1, "2. x")],
    )


def test_formatting_preserves_text(spark):
    records_df = create_df(
        spark,
        [(5, ""), (-1, " a\n"), (None, "a"), (1, None)],
        "number BIGINT, text STRING",
    )
    assert collect_tuples(format_records(records_df)) == [
        ("5. ",),
        ("-1.  a\n",),
        (None,),
        (None,),
    ]


def test_format_and_parse_round_trip(spark):
    records_df = create_df(spark, VALID.values(), "number BIGINT, text STRING")
    assert collect_tuples(valid_records(format_records(records_df))) == list(
        VALID.values()
    )


def test_parsing_uses_no_python_udfs_or_shuffles(spark, small_tables):
    plan = get_physical_plan(
        format_records(
            valid_records(spark.read.parquet(f"{small_tables}/raw_lines.parquet"))
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
