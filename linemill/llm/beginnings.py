"""Hash every prefix of every conversation using a single sort of turn digests.

A prefix is identified by two 64-bit hashes. Each is the XOR of per-turn hashes of content and depth.
Tasks accumulate them over the sorted chunks without another shuffle. A conversation may span any number of tasks,
since the only state a task needs from earlier ones is the current conversation's start position and running hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from linemill.functions.literals import sql_array
from linemill.llm.arrays import GOLDEN_GAMMA, mix64
from linemill.llm.frames import checkpoint_and_cleanup
from linemill.operators.joins import with_bloom_filter_flag
from linemill.operators.positions import SortedRows
from linemill.operators.sorting import sort_rows

HASH_COLUMNS = ["high", "low"]
PARENT_HASH_COLUMNS = ["parent_high", "parent_low"]

_PASSTHROUGH_COLUMNS = {
    "_chunk": "INT",
    "position": "BIGINT",
    "conv_id": "BIGINT",
    "tokens": "BIGINT",
    "is_end": "BOOLEAN",
}
_COLUMNS = _PASSTHROUGH_COLUMNS | dict.fromkeys(
    ["depth", *HASH_COLUMNS, *PARENT_HASH_COLUMNS], "BIGINT"
)


class ConversationPrefixes:
    """Conversations sorted by ``conv_id``, each with one row per turn followed by an ``is_end`` marker row.

    Takes the same arguments as :class:`~linemill.llm.conversation_trie.ConversationTrie`.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None, tokens: str):
        sorted_rows = SortedRows(_sorted_digests(turns, conversations, tokens))
        self._rows = sorted_rows.rows.selectExpr(
            "* EXCEPT (_row)", f"{sorted_rows.line_no()} AS position"
        )

        # Initial state for each sorted chunk, plus one past the last: the position of the preceding end marker
        # and the accumulated hashes of the turns since that marker.
        chunk_count = len(sorted_rows.chunk_sizes())
        ends = np.zeros(chunk_count + 1, np.int64)
        hashes = np.zeros((chunk_count + 1, len(HASH_COLUMNS)), np.int64)
        for chunk, position in (
            self._rows.filter("is_end")
            .groupBy("_chunk")
            .agg(F.max("position"))
            .collect()
        ):
            ends[chunk + 1] = position
        ends = np.maximum.accumulate(ends)
        trailing_turns = self._rows.filter(
            f"position > {sql_array(ends.tolist(), 'BIGINT')}[_chunk + 1]"
        )
        last_hashes = (max_by(name, "position") for name in HASH_COLUMNS)
        for chunk, *chunk_hashes in (
            _accumulate_prefix_hashes(trailing_turns, ends[1:], hashes.copy())
            .groupBy("_chunk")
            .agg(*last_hashes)
            .collect()
        ):
            hashes[chunk + 1] = chunk_hashes
        for chunk in np.flatnonzero(ends[1:] == ends[:-1]):
            hashes[chunk + 1] ^= hashes[chunk]
        self._carried = ends, hashes

    def conversations(self) -> DataFrame:
        """Return the distinct ``conv_id`` values."""
        return self._rows.filter("is_end").select("conv_id")

    def steps(self) -> DataFrame:
        """Return each row with its 1-based ``position`` and the ``depth`` and :data:`HASH_COLUMNS` of its prefix.

        Turn rows also have ``tokens`` and the :data:`PARENT_HASH_COLUMNS` of the preceding prefix. Needs no shuffle.
        """
        return _accumulate_prefix_hashes(self._rows, *self._carried).drop("_chunk")


def _sorted_digests(
    turns: DataFrame, conversations: DataFrame | None, tokens: str
) -> DataFrame:
    """Sort turn digests and end markers. Text is included in the sort only where it may be needed as a tiebreaker."""
    normalized_exprs = [
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ]
    valid_turns = turns.filter("conv_id IS NOT NULL").selectExpr(*normalized_exprs)
    key_counts = valid_turns.groupBy("conv_id", "turn").count()
    if conversations is not None:
        conv_ids = conversations.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id"
        )
        key_counts = key_counts.unionByName(conv_ids, allowMissingColumns=True)
    key_counts = checkpoint_and_cleanup(key_counts)
    digests = with_bloom_filter_flag(
        valid_turns, key_counts.filter("count > 1"), ["conv_id", "turn"], "may_tie"
    ).selectExpr(
        "conv_id",
        "false AS is_end",
        "turn",
        *(f"IF(may_tie, {name}, NULL) AS tied_{name}" for name in ("role", "text")),
        f"bigint({tokens}) AS tokens",
        *(
            f"xxhash64({seed}, length(role), role, text) AS {name}"
            for seed, name in enumerate(HASH_COLUMNS)
        ),
    )
    ends = (
        key_counts.select("conv_id")
        .distinct()
        .selectExpr("*", "true AS is_end", *(f"0L AS {name}" for name in HASH_COLUMNS))
    )
    turn_sort_keys = ["turn", "tied_role", "tied_text"]
    return sort_rows(
        digests.unionByName(ends, allowMissingColumns=True),
        ["conv_id", "is_end", *turn_sort_keys],
    ).drop(*turn_sort_keys)


def _accumulate_prefix_hashes(
    rows: DataFrame, ends: np.ndarray, initial_hashes: np.ndarray
) -> DataFrame:
    """Compute running hashes per chunk, starting from the preceding end marker's position and the hashes since."""

    def scan_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_end = carry = None
        for batch in filter(len, batches):
            if last_end is None:
                chunk = batch["_chunk"][0].as_py()
                last_end = ends[chunk]
                carry = initial_hashes[chunk]
            position, is_end = np.asarray(batch["position"]), np.asarray(
                batch["is_end"]
            )
            prev_end = np.maximum.accumulate(
                np.append(last_end, np.where(is_end, position, 0))
            )
            depth = position - prev_end[:-1] - is_end

            content_hashes = np.column_stack(
                [batch[name] for name in HASH_COLUMNS]
            ).view(np.uint64)
            turn_hashes = mix64(
                content_hashes + depth.view(np.uint64)[:, None] * GOLDEN_GAMMA
            ).view(np.int64)
            turn_hashes[is_end] = 0
            # Row i + 2 is the cumulative XOR through batch row i. Row 0 represents any end marker before the batch.
            running_xor = np.bitwise_xor.accumulate(
                np.vstack([np.zeros_like(carry), carry, turn_hashes])
            )
            xor_at_end = running_xor[
                np.where(prev_end >= position[0], prev_end - position[0] + 2, 0)
            ]
            prefix_hashes = running_xor[2:] ^ xor_at_end[:-1]
            last_end = prev_end[-1]
            carry = running_xor[-1] ^ xor_at_end[-1]

            parent_hashes = (
                pa.array(column, mask=is_end)
                for column in (prefix_hashes ^ turn_hashes).T
            )
            yield pa.record_batch(
                [
                    *batch.select(list(_PASSTHROUGH_COLUMNS)).columns,
                    depth,
                    *prefix_hashes.T,
                    *parent_hashes,
                ],
                list(_COLUMNS),
            )

    return rows.mapInArrow(
        scan_chunk,
        ", ".join(f"{name} {sql_type}" for name, sql_type in _COLUMNS.items()),
    )
