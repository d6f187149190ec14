"""Expressions to parse, format and validate ``<number>. <text>`` lines."""

from __future__ import annotations

from linemill.functions.literals import sql_string

# Unicode's 25 whitespace characters, which are trimmed from both ends of a record's text.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"

# The digest of an empty sequence of lines.
EMPTY_SEQUENCE_DIGEST = "0"

# Integer syntax: ASCII digits with an optional sign, optional ASCII whitespace padding, then any trailing NULs.
# A cast alone would also accept other control characters as padding.
INTEGER_PATTERN = r"[\x09-\x0D ]*+[+-]?+[0-9]++[\x09-\x0D ]*+\x00*+"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse ``text`` as an integer, returning null if it is invalid or overflows ``sql_type``."""
    return rf"IF({text} RLIKE r'\A{INTEGER_PATTERN}\z', try_cast({text} AS {sql_type}), NULL)"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return f"coalesce(btrim({text}, {sql_string(WHITE_SPACE)}) = '', true)"


def has_line_break(text: str) -> str:
    """Check whether ``text`` contains CR or LF, which would split it across lines in a file."""
    return f"(contains({text}, char(10)) OR contains({text}, char(13)))"


def extract_number(line: str) -> str:
    """Extract the number before the first dot of a valid line."""
    return f"try_cast(substring_index({line}, '.', 1) AS BIGINT)"


def text_of(line: str) -> str:
    """Extract the trimmed text after the first dot of a valid line.

    Trimming a set of characters is slow, so it is skipped where one space follows the dot and both
    ends of the text are visible ASCII.
    """
    dot_pos = f"instr({line}, '.')"
    starts_with_visible_ascii = f"substr(binary({line}), {dot_pos} + 1, 2) BETWEEN binary(' !') AND binary(' ~')"
    ends_with_visible_ascii = (
        f"substr(binary({line}), -1) BETWEEN binary('!') AND binary('~')"
    )
    trimmed = f"btrim(substr({line}, {dot_pos} + 1), {sql_string(WHITE_SPACE)})"
    return f"IF({starts_with_visible_ascii} AND {ends_with_visible_ascii}, substr({line}, {dot_pos} + 2), {trimmed})"


def _matches_line_format(line: str) -> str:
    return rf"{line} RLIKE r'(?s)\A{INTEGER_PATTERN}\..'"


def is_valid(line: str) -> str:
    """Check whether a line is a 64-bit integer, a dot and at least one more character. Never null.

    The common format is checked first as a fast path, because up to 18 digits cannot overflow.
    """
    fast_path = rf"{line} RLIKE r'\A[0-9]{{1,18}}+\. '"
    return f"coalesce({fast_path} OR {_matches_line_format(line)} AND {extract_number(line)} IS NOT NULL, false)"


def malformed_reason(line: str) -> str:
    """Return the first reason a line is malformed, or null for a valid line."""
    return f"""CASE
        WHEN {_matches_line_format(line)} THEN IF({extract_number(line)} IS NULL, 'overflow', NULL)
        WHEN {is_blank(line)} THEN 'blank'
        WHEN instr({line}, '.') = 0 THEN 'no_dot'
        WHEN instr({line}, '.') = length({line}) THEN 'ends_at_dot'
        ELSE 'bad_number' END"""


def stored_size(line: str = "value") -> str:
    """Return the size of a line in bytes, including its LF terminator."""
    return f"(octet_length({line}) + 1)"


def checksum(line: str, weight: str = "1") -> str:
    """Build an aggregate that sums ``weight`` times the unsigned CRC-32 of each line's bytes; 0 for empty input."""
    return f"CAST(coalesce(sum(CAST({weight} AS DECIMAL(19, 0)) * crc32(binary({line}))), 0) AS DECIMAL(38, 0))"


def sequence_digest(predicate: str = "true") -> str:
    """Aggregate ``line_no`` and ``value`` into a row count and an order-sensitive 128-bit hash of the lines."""
    agg_exprs = "count(*)", *(
        f"bit_xor(xxhash64({seed}, line_no, value))" for seed in (0, 1)
    )
    return f"concat_ws('-', {', '.join(f'hex({agg_expr} FILTER (WHERE {predicate}))' for agg_expr in agg_exprs)})"


def canonical_line(number: str = "number", text: str = "text") -> str:
    """Format a record as a line. Empty text leaves a trailing space, which keeps the line valid."""
    return f"concat(CAST({number} AS STRING), '. ', {text})"
