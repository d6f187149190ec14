"""Sort keys for record order: text by UTF-16 code units, then signed number.

Spark compares strings by their UTF-8 bytes. The two orders differ in one place only: UTF-16
puts U+E000..U+FFFF after the characters beyond U+FFFF. In UTF-8 the former start with byte EE or
EF and the latter with F0..F4, and no valid text contains F5 or F6. Remapping EE and EF to those two
gives a key that sorts in UTF-16 order, is no longer than the text, and is reversible. Only the key
therefore needs to be shuffled, not the text as well.

A key may not be valid UTF-8, so decode it back to text before storing or collecting it.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

from linemill.functions.literals import sql_string

ORDERS = ("utf16", "utf8")

_UTF16_BYTE_REMAPPING = ((b"\xee", b"\xf5"), (b"\xef", b"\xf6"))

# No key contains this byte, so appending it to a prefix gives an upper bound for all keys with that prefix.
MAX_KEY_SENTINEL = sql_string(b"\xff")


def _get_byte_remapping(order: str) -> Sequence[tuple[bytes, bytes]]:
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, not {order!r}")
    return _UTF16_BYTE_REMAPPING if order == "utf16" else ()


def text_key(text: str = "text", order: str = "utf16") -> str:
    """Encode ``text`` as a string key that Spark sorts in the given order."""
    for text_byte, key_byte in _get_byte_remapping(order):
        text = f"replace({text}, {sql_string(text_byte)}, {sql_string(key_byte)})"
    return text


def key_to_text(key: str, order: str = "utf16") -> str:
    """Decode a sort key from :func:`text_key` back to the original text."""
    for text_byte, key_byte in _get_byte_remapping(order):
        key = f"replace({key}, {sql_string(key_byte)}, {sql_string(text_byte)})"
    return key


def record_key(text: str = "text", number: str = "number") -> str:
    """Build a ``(key, number)`` struct that ``<``, ``min`` and ``max`` compare in record order."""
    return f"named_struct('key', {text_key(text)}, 'number', {number})"


def key_bytes(text: str) -> bytes:
    """Return the sort key of a Python string as bytes."""
    key = text.encode()
    for text_byte, key_byte in _UTF16_BYTE_REMAPPING:
        key = key.replace(text_byte, key_byte)
    return key


def record_order(record: Sequence) -> tuple[bytes, int]:
    """Return a Python sort key that puts ``(number, text)`` pairs in record order."""
    number, text = record
    return key_bytes(text), number


def record_key_array(records: Sequence[tuple[int, str]]) -> Column:
    """Build an array literal with the :func:`record_key` of each ``(number, text)``, bypassing the SQL parser."""
    keys = [
        {"key": base64.b64encode(key_bytes(text)).decode(), "number": number}
        for number, text in records
    ]
    binary_keys = from_json(
        lit(json.dumps(keys)), "ARRAY<STRUCT<key: BINARY, number: BIGINT>>"
    )
    return binary_keys.cast("ARRAY<STRUCT<key: STRING, number: BIGINT>>")
