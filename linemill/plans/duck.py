"""DuckDB SQL for the line format and record sort order, used to compute expected query results.

This module shares no code with the Spark implementation, so a shared bug cannot mask a wrong result.
"""

from __future__ import annotations

import zlib

WHITESPACE_PATTERN = r"[\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
INTEGER_PATTERN = r"[\x09-\x0D ]*[+-]?[0-9]+[\x09-\x0D ]*\x00*"

LINE = "number || '. ' || text"

# Hex patterns for well-formed UTF-8 characters and for the longest valid prefix of a truncated one.
_CONTINUATION_BYTE = "[89AB][0-9A-F]"
_THREE_BYTE_PREFIX = (
    f"(?:E0[AB][0-9A-F]|ED[89][0-9A-F]|E[1-9A-CEF]{_CONTINUATION_BYTE})"
)
_FOUR_BYTE_PREFIX = f"(?:F0[9AB][0-9A-F]|F48[0-9A-F]|F[1-3]{_CONTINUATION_BYTE})"
UTF8_CHARACTER = f"[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_TRUNCATED_CHARACTER = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|.."
)

# DuckDB has no built-in CRC-32, so compute it from a lookup table indexed by byte value.
_CRC_TABLE = [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)]


def crc32(text: str) -> str:
    return f"""xor(4294967295, list_reduce(
        [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(encode({text})), '..')],
        lambda crc, byte: xor(crc >> 8, {_CRC_TABLE}[(xor(crc, byte) & 255) + 1]), 4294967295))"""


def utf16_sort_key(text: str = "text") -> str:
    """Build a sort key for UTF-16 code unit order by escaping U+10FFFF and prefixing U+E000..U+FFFF with it."""
    escaped = f"replace({text}, chr(1114111), chr(1114111) || chr(1))"
    return rf"regexp_replace({escaped}, '[\x{{E000}}-\x{{FFFF}}]', chr(1114111) || '\0', 'g')"


SORT_ORDER = f"{utf16_sort_key()}, number"
SORT_KEY = f"struct_pack(t := {utf16_sort_key()}, n := number)"


def is_blank(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{WHITESPACE_PATTERN}*'), true)"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    digits_expr = f"regexp_extract({text}, '[+-]?[0-9]+')"
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN TRY_CAST({digits_expr} AS {sql_type}) END"


def parse_lines(source: str) -> str:
    """Build a subquery that adds ``number`` and ``text`` to ``source``; both are null for malformed lines."""
    number_expr = parse_integer("split_part(value, '.', 1)")
    text_expr = f"regexp_replace(substr(value, strpos(value, '.') + 1), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"""(
        SELECT *, CASE WHEN number IS NOT NULL THEN {text_expr} END AS text
        FROM (
            SELECT *, CASE WHEN strpos(value, '.') BETWEEN 1 AND length(value) - 1 THEN {number_expr} END AS number
            FROM {source}))"""


def parse_valid_records(source: str) -> str:
    return f"(SELECT * FROM {parse_lines(source)} WHERE number IS NOT NULL)"


def sorted_lines(source: str, group_col: str | None = None) -> str:
    """Build a query that formats records as lines numbered in sort order, globally or per ``group_col``."""
    select_prefix, partition_clause = (
        (f"{group_col},", f"PARTITION BY {group_col}") if group_col else ("", "")
    )
    return f"SELECT {select_prefix} row_number() OVER ({partition_clause} ORDER BY {SORT_ORDER}) AS line_no, {LINE} AS value FROM {source}"


RAW_RECORDS = parse_valid_records("raw_lines")
RUN_RECORDS = parse_valid_records("run_lines")
TYPED_RECORDS = (
    "(SELECT * FROM typed_records WHERE number IS NOT NULL AND text IS NOT NULL)"
)

LANDED_DAY = (
    "coalesce(strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d'), 'unknown')"
)

BLOB_LINES = rf"""(
    WITH characters AS (
        SELECT blob_id, regexp_extract_all(
            regexp_replace(hex(content), '^EFBBBF', ''), '{UTF8_CHARACTER}|{_TRUNCATED_CHARACTER}') AS codes
        FROM file_blobs),
    decoded AS (
        SELECT blob_id, decode(unhex(array_to_string(
            [CASE WHEN regexp_full_match(code, '{UTF8_CHARACTER}') THEN code ELSE 'EFBFBD' END FOR code IN codes],
            ''))) AS body
        FROM characters),
    cut AS (SELECT blob_id, regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines FROM decoded)
    SELECT blob_id, generate_subscripts(lines, 1) AS line_no, rtrim(unnest(lines), chr(13) || chr(10)) AS value
    FROM cut)"""

EDITED_LINES = """(
    WITH winners AS (
        SELECT * FROM line_edits WHERE edit_kind IN ('put', 'delete') AND edited_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY edited_at DESC, edit_id DESC) = 1)
    SELECT file_id, line_no, value, edit_id FROM winners WHERE edit_kind = 'put'
    UNION ALL
    SELECT file_id, line_no, value, NULL FROM raw_lines ANTI JOIN winners USING (file_id, line_no))"""
