"""Tests for the conversation trie and list ranking. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest

from linemill.llm import beginnings, conversation_trie
from linemill.llm.conversation_trie import ConversationTrie
from linemill.llm.list_ranking import rank_lists
from linemill.llm.queries import trie_report
from linemill.llm.tables import SCHEMAS
from linemill.session import temporary_settings
from tests.llm.corpus import HUGE_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.model import create_df, collect_tuples


def group_turns_by_conversation(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns.items()
    }


def compute_reference_report(conversations):
    """Compute the expected report by building an in-memory trie and aggregating it bottom-up."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    leaf_counts = {}
    saved_bytes = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    report = []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_nodes = conv_ids_by_node[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_bytes[node] = sum(saved_bytes[child] for child in child_nodes) + (
            (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        stats = (
            len(conv_ids),
            len(child_nodes),
            leaf_counts[node],
            saved_bytes[node],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        report.append(
            (
                conv_ids[0],
                len(node),
                conv_ids_by_node[node[:-1]][0] if node else None,
                *stats,
            )
        )
        children[node[:-1]].append(node)
    return sorted(report)


def create_turns_df(spark, rows):
    return create_df(spark, rows, SCHEMAS["conversations"])


def test_ranks_linked_lists_across_multiple_tasks(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-1000, 1000), 700)
    rows, expected = [], []
    for members in (ids[:600], ids[600:699], ids[699:]):
        weights = [rng.randrange(-5, 10**12) for _ in members]
        rows += zip(members, [*members[1:], None], weights)
        expected += zip(members, accumulate(weights, initial=0))
    elements = create_df(
        spark, sorted(rows), "element BIGINT, next BIGINT, size BIGINT"
    )
    assert sorted(
        collect_tuples(rank_lists(elements, ["size"], elements_per_task=150))
    ) == sorted(expected)


def test_list_ranking_rejects_cycles(spark):
    cyclic_list = create_df(
        spark,
        [(1, 2, 1), (2, 3, 1), (3, 1, 1)],
        "element BIGINT, next BIGINT, size BIGINT",
    )
    with pytest.raises(Exception, match="circle"):
        rank_lists(cyclic_list, ["size"])


def test_deep_skewed_trie_matches_reference(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_BLOCK_TURNS", 16)
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            3 * turn,
            rng.choice(["user", "tool"]),
            rng.choice(["a", "bb", "ééé"]),
        )
        for conv_id in rng.sample(range(-500, 500), 200)
        for turn in range(rng.randint(1, 6))
    ]
    rows += [(conv_id, 0, "user", "a") for conv_id in range(5000, 15_000)]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (700, 701, 703)
        for turn in range(conv_id - 400)
    ]
    trie = ConversationTrie(create_turns_df(spark, rng.sample(rows, len(rows))))
    assert sorted(collect_tuples(trie_report(trie))) == compute_reference_report(
        group_turns_by_conversation(rows)
    )


def test_prefixes_span_tasks_and_batches_and_sort_uses_text_only_for_ties(
    spark, monkeypatch
):
    rows = [
        (conv_id, turn, "user", f"turn {turn % 3}")
        for conv_id in (1, 40)
        for turn in range(400)
    ]
    rows += [
        (conv_id, turn, "user", f"turn {turn % 2}")
        for conv_id in range(2, 30)
        for turn in range(conv_id % 5)
    ]
    rows += [(41, 0, "user", "turn 1"), (41, 0, "user", "turn 0")]
    sort_inputs, sort_rows = [], beginnings.sort_rows
    monkeypatch.setattr(
        beginnings,
        "sort_rows",
        lambda df, by: sort_inputs.append(df) or sort_rows(df, by),
    )
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        steps = (
            beginnings.ConversationPrefixes(create_turns_df(spark, rows), None, "1")
            .steps()
            .collect()
        )
    assert sort_inputs[0].filter("tied_text IS NOT NULL").count() == 2

    conversations = group_turns_by_conversation(rows)
    prefix_hashes = {
        (conversations[step.conv_id][: step.depth], (step.high, step.low))
        for step in steps
    }
    assert (
        len(prefix_hashes)
        == len(dict(prefix_hashes))
        == len({hashes for _, hashes in prefix_hashes})
    )
    assert {step.conv_id: step.depth for step in steps if step.is_end} == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }
    assert sorted(step.position for step in steps) == list(
        range(1, len(rows) + len(conversations) + 1)
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, HUGE_TEXT]
    rows = [
        (conv_id, turn, None, text)
        for conv_id in (1, 2)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (3, None, "", ""),
        (3, 5, "b", "x"),
        (3, 5, "a", "y"),
        (3, 5, "a", "y"),
        (None, 0, "a", "y"),
    ]
    rows += [(4, 0, "ab", "c"), (5, 0, "a", "bc")]
    turns = with_conflicting_columns(create_turns_df(spark, rows)).selectExpr(
        "*", "1 AS depth", "2 AS node", "3 AS high"
    )
    trie = ConversationTrie(
        turns, create_df(spark, [(0,), (1,), (None,)], "conv_id BIGINT")
    )
    assert sorted(collect_tuples(trie_report(trie))) == compute_reference_report(
        {0: (), **group_turns_by_conversation(rows)}
    )
    assert collect_tuples(trie_report(ConversationTrie(turns.limit(0)))) == []


def test_euler_tour_positions_enclose_subtrees_and_token_count_is_configurable(spark):
    conversations = enumerate(["ab", "ac", "d"])
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations
        for turn, text in enumerate(texts)
    ]
    nodes = ConversationTrie(create_turns_df(spark, rows), tokens="10").nodes()
    assert sorted(
        collect_tuples(
            nodes.select(
                "enter_position", "exit_position", "conv_id", "depth", "saved_tokens"
            )
        )
    ) == [
        (0, 9, 0, 0, 10),
        (1, 6, 0, 1, 10),
        (2, 3, 0, 2, 0),
        (4, 5, 1, 2, 0),
        (7, 8, 2, 1, 0),
    ]
