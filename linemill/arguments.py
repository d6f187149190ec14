"""Argument validation that runs before a job writes anything."""

from __future__ import annotations

import os
from collections.abc import Iterable

from linemill.functions.lines import WHITE_SPACE

PathLike = str | os.PathLike


def require_path(path: PathLike | None, name: str) -> str:
    """Return the path as a string, or raise ``ValueError`` if it is blank."""
    if path is None or not os.fspath(path).strip(WHITE_SPACE):
        raise ValueError(f"{name} must not be blank")
    return os.fspath(path)


def require_paths(paths: Iterable[PathLike], name: str) -> list[str]:
    """Apply :func:`require_path` to each path. Reject a bare path instead of iterating over its characters."""
    if isinstance(paths, PathLike):
        raise ValueError(
            f"{name}s must be a list, not the single path {os.fspath(paths)}"
        )
    return [require_path(path, name) for path in paths]


def require_positive(**counts: int) -> None:
    """Raise ``ValueError`` naming the first argument that is not a positive integer."""
    for name, count in counts.items():
        if isinstance(count, bool) or not isinstance(count, int) or count < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {count!r}"
            )
