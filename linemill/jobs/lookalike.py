"""Generate synthetic test files that follow the distribution of real input without reproducing it.

A profile has two tables. ``shapes`` counts lines by category: malformed lines by error type,
frequent texts by exact value, and all other texts only by length and frequency.
``numbers`` holds the quantiles of all numbers along with their ranks, which capture their density.
Generation samples a shape and a number for each line, and synthesizes the infrequent texts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from linemill.arguments import PathLike, require_path
from linemill.functions.draws import DEFAULT_SEED, random_below
from linemill.functions.lines import canonical_line, malformed_reason, text_of
from linemill.functions.literals import sql_array
from linemill.operators.generation import WeightedSampler, generate_row_ids
from linemill.operators.records import valid_records
from linemill.operators.selection import select_quantile_records
from linemill.sources.filesystem import Location, validate_output_path
from linemill.sources.parquet import read_table, write_table
from linemill.sources.text import write_lines

# Texts that occur in at least this fraction of records are stored verbatim in the profile.
FREQUENT_SHARE = 0.001
# An interval of numbers is dense if it has fewer than this many possible values per record.
_SPARSE_VALUES = 100

_SHAPES_SCHEMA = "fault STRING, text STRING, length INT, band INT, text_count BIGINT, line_count BIGINT"
_NUMBERS_SCHEMA = "step BIGINT, line_no BIGINT, number BIGINT"
_MAX_WIDTH = (1 << 63) - 1


def learn_profile(lines: DataFrame, profile_path: PathLike) -> None:
    """Write a statistical profile of the lines. Its size depends on the number of distinct shapes, not the row count."""
    profile = Location(lines.sparkSession, require_path(profile_path, "profile path"))
    numbers = valid_records(lines).select("number")
    record_count = numbers.count()

    text_counts = (
        lines.selectExpr(f"{malformed_reason('value')} AS fault", "value")
        .groupBy("fault", expr(f"IF(fault IS NULL, {text_of('value')}, NULL) AS text"))
        .agg(expr("count(*) AS copies"))
    )
    # Keep single-character texts: they leak nothing, and there are too few letters to synthesize many distinct ones.
    keep_text = f"length(text) < 2 OR copies >= {max(2, math.ceil(record_count * FREQUENT_SHARE))}"
    shapes = (
        text_counts.selectExpr(
            "fault",
            f"IF({keep_text}, text, NULL) AS text",
            "length(text) AS length",
            "copies",
        )
        .groupBy("fault", "text", "length", expr("int(log2(copies)) AS band"))
        .agg(expr("count(*) AS text_count"), expr("sum(copies) AS line_count"))
    )
    write_table(shapes, profile / "shapes")

    # Each quantile exposes an actual input value, so keep the resolution no finer than the sampling error.
    num_bins = math.ceil(1 / (0.01 + 2.4 / math.sqrt(max(1, record_count))))
    quantiles = select_quantile_records(
        numbers.selectExpr("number", "'' AS text"), 2 * num_bins, record_count
    )
    write_table(quantiles.drop("text"), profile / "numbers")


def generate_lookalike(
    spark: SparkSession,
    profile_path: PathLike,
    output_path: PathLike,
    total: int | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write ``total`` synthetic lines using only a stored profile. Defaults to the line count of the profiled input."""
    output = validate_output_path(spark, output_path, [profile_path])
    profile = Location(spark, profile_path)
    shapes = read_table(spark, profile / "shapes", _SHAPES_SCHEMA)
    quantiles = sorted(
        read_table(spark, profile / "numbers", _NUMBERS_SCHEMA).collect()
    )
    (line_count,) = shapes.selectExpr("coalesce(sum(line_count), 0)").first()

    sampler = WeightedSampler(shapes.withColumnRenamed("line_count", "tickets"))
    sampled_shapes = sampler.draw(
        generate_row_ids(spark, range(line_count if total is None else total)), seed
    )
    number_expr = "1"
    if quantiles:
        # Shapes of valid records (null fault) sort first.
        number_expr = _number(
            quantiles,
            f"{sampler.share_drawn(seed)} * {line_count} / {quantiles[-1].line_no}",
            seed,
        )
    records = sampled_shapes.selectExpr(
        "fault", f"{number_expr} AS number", f"{_synthetic_text_expr(seed)} AS text"
    )
    value_expr = f"""CASE fault
        WHEN 'blank' THEN ''
        WHEN 'no_dot' THEN concat(number, ' without dot')
        WHEN 'ends_at_dot' THEN concat(number, '.')
        WHEN 'bad_number' THEN concat('x', number, '. bad number')
        WHEN 'overflow' THEN concat(repeat('9', 20), '. too large')
        ELSE {canonical_line()} END"""
    write_lines(records.selectExpr(f"{value_expr} AS value"), output)


def _number(quantiles: list[Row], shape_fraction: str, seed: int) -> str:
    """Build SQL that samples a number from a random bin of three quantiles, using exact 64-bit arithmetic.

    Sparse bins are sampled uniformly between two adjacent quantiles. In a dense bin that would often
    reproduce a real record, so the middle quantile is always used. Dense bins are also mapped to shapes
    in order, by ``shape_fraction``, so that each retained text is paired with only a few of those numbers.
    """
    dense, sparse = [], []
    for low, middle, high in zip(quantiles[::2], quantiles[1::2], quantiles[2::2]):
        intervals = (low, middle), (middle, high)
        if any(
            end.number - start.number < _SPARSE_VALUES * (end.line_no - start.line_no)
            for start, end in intervals
        ):
            dense += [(middle.number, 1)] * 2
        else:
            sparse += [
                (start.number, min(end.number - start.number + 1, _MAX_WIDTH))
                for start, end in intervals
            ]
    starts, widths = (sql_array(column, "BIGINT") for column in zip(*dense, *sparse))
    random_idx = random_below(len(dense) + len(sparse), seed, "step", ["row_id"])
    interval_idx = f"IF({random_idx} < {len(dense)}, least(int({shape_fraction} * {len(dense)}), {len(dense) - 1}), {random_idx})"
    return f"{starts}[{interval_idx}] + {random_below(f'{widths}[{interval_idx}]', seed, 'number', ['row_id'])}"


def _synthetic_text_expr(seed: int) -> str:
    """Build SQL that returns a shape's stored text, or else one of ``text_count`` synthetic texts of its length."""
    variant_id = f"IF(band = 0, row_id, {random_below('text_count', seed, 'variant', ['row_id'])})"
    letters = f"translate(md5(concat_ws(':', {int(seed)}, length, band, {variant_id})), '0123456789', 'ghiklmnopr')"
    return f"coalesce(text, rpad('', length, {letters}))"
