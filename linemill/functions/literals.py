"""Safely render Python values and column names as Spark SQL literals and identifiers."""

from __future__ import annotations

import json
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str | bytes) -> str:
    """Build a string literal, hex-encoded so that no character needs escaping."""
    raw = value.encode() if isinstance(value, str) else value
    return f"CAST(X'{raw.hex()}' AS STRING)"


def sql_array(values: Iterable, element_type: str) -> str:
    """Build an array literal, serialized as a single JSON string that Spark parses once during planning."""
    return f"from_json({sql_string(json.dumps(list(values)))}, 'ARRAY<{element_type}>')"
