"""A trie of shared conversation prefixes, and the tokens that a prefix cache would save.

An *Euler tour* of the trie enters and exits every node once, and each subtree lies between the two arcs of its
root (Tarjan and Vishkin, 1985). Each arc's successor depends only on its node's parent and children.
List ranking (:mod:`~linemill.llm.list_ranking`) gives running sums at every arc, and a subtree's sum is the
difference of two of them. The number of iterations is therefore independent of the trie's depth.

A node's ID is the position of its prefix in the conversation with the smallest ID (:mod:`~linemill.llm.beginnings`).
Most nodes therefore directly *follow* their parent and are linked with window functions. Only the others, the
*branches*, need a join to find their parent and siblings. There is about one branch per conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linemill.llm.beginnings import (
    HASH_COLUMNS,
    PARENT_HASH_COLUMNS,
    ConversationPrefixes,
)
from linemill.llm.frames import spread_join, checkpoint_and_cleanup
from linemill.llm.list_ranking import rank_lists
from linemill.operators.joins import split_by_bloom_filter
from linemill.operators.positions import SortedRows
from linemill.operators.sorting import sort_rows

_PREFIX_KEY_EXPR = "struct(high, low) AS beginning"
# Windows are partitioned into blocks of this many positions. The first node of a block is treated as a branch.
_BLOCK_TURNS = 4096
_BLOCK_WINDOW = "OVER (PARTITION BY block ORDER BY node)"


class ConversationTrie:
    """A trie with one node per distinct conversation prefix, rooted at the empty prefix.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows
    count as separate turns, and rows with a null ``conv_id`` are dropped. ``conversations`` may list the ``conv_id`` of
    additional conversations that have no turns. With no conversations, the trie has no nodes, not even a root.

    Turns are equal if their role and full text match. ``tokens`` is a SQL expression over those two columns that
    gives a turn's token count.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: str = "octet_length(text)",
    ):
        self._beginnings = ConversationPrefixes(turns, conversations, tokens)
        root_exprs = (
            f"0L AS {name}" for name in ("position", "depth", "tokens", *HASH_COLUMNS)
        )
        root_rows = self._beginnings.conversations().selectExpr(
            "conv_id", "false AS is_end", *root_exprs
        )
        prefixes = self._beginnings.steps().unionByName(
            root_rows, allowMissingColumns=True
        )
        nodes = prefixes.groupBy("depth", *HASH_COLUMNS).agg(
            F.min("position").alias("node"),
            *(
                F.min(name).alias(name)
                for name in ("conv_id", "tokens", *PARENT_HASH_COLUMNS)
            ),
            expr("count_if(NOT is_end) AS n_convs"),
            expr("count_if(is_end) AS n_ends"),
        )
        with_block = nodes.selectExpr("*", f"node DIV {_BLOCK_TURNS} AS block")
        with_follows = with_block.selectExpr(
            "*", f"lag(node) {_BLOCK_WINDOW} <=> node - 1 AS follows"
        )
        branch_parent_hashes = {
            name: expr(f"IF(follows, NULL, {name})") for name in PARENT_HASH_COLUMNS
        }
        self._nodes = checkpoint_and_cleanup(
            with_follows.withColumns(branch_parent_hashes)
        )

    def nodes(self) -> DataFrame:
        """Return one row per node. A node's *members* are the conversations that start with its prefix.

        A node is identified by ``conv_id`` (its smallest member) and ``depth``, and its parent by ``parent_conv_id``.
        It has ``n_children`` children and ``n_convs`` members, of which ``n_ends`` end at the node. Its subtree has
        ``n_leaves`` leaves and saves ``saved_tokens`` if each node is processed once instead of once per member.
        The subtree contains the nodes whose ``enter_position`` on the Euler tour is between this node's
        ``enter_position`` and ``exit_position``. ``beginning`` is the prefix hash.
        """
        linked_nodes = self._linked()
        ranks = rank_lists(
            _build_euler_tour(linked_nodes), ["position", "leaves", "saved"]
        )
        subtree_sums = {
            name: f"sum(IF(element % 2 = 1, {name}, -{name}))"
            for name in ("leaves", "saved")
        }
        subtrees = ranks.groupBy(expr("element DIV 2 AS node")).agg(
            expr(f"{subtree_sums['leaves']} AS n_leaves"),
            expr(f"{subtree_sums['saved']} AS saved_tokens"),
            F.min("position").alias("enter_position"),
            F.max("position").alias("exit_position"),
        )
        count_columns = "n_convs", "n_ends", "n_children"
        node_stats = linked_nodes.selectExpr(
            "node",
            _PREFIX_KEY_EXPR,
            "conv_id",
            "depth",
            "parent_conv_id",
            *count_columns,
        )
        return node_stats.join(subtrees.hint("merge"), "node").drop("node")

    def endings(self) -> DataFrame:
        """Return each ``conv_id`` with the prefix hash (``beginning``) of the node where the conversation ends."""
        return (
            self._beginnings.steps()
            .filter("is_end")
            .selectExpr("conv_id", _PREFIX_KEY_EXPR)
        )

    def _far_links(self) -> DataFrame:
        """Return the links that need a join: one row per ``node`` that has branches, and one row per branch.

        Parent rows have ``n_branches`` and ``first_branch``. Branch rows have ``fork`` (the parent node),
        ``fork_conv_id`` and ``next_branch``.
        """
        branches = self._nodes.filter("depth > 0 AND NOT follows").select(
            *PARENT_HASH_COLUMNS, "node"
        )
        # Siblings get consecutive ranks, so the next sibling can be found without scanning all of them.
        branches = SortedRows(
            sort_rows(branches, [*PARENT_HASH_COLUMNS, "node"])
        ).numbered("rank")
        sibling_groups = branches.groupBy(PARENT_HASH_COLUMNS).agg(
            count("*"), F.min("node"), F.max("rank")
        )
        sibling_groups = sibling_groups.toDF(
            *HASH_COLUMNS, "n_branches", "first_branch", "last_rank"
        )
        candidates, _ = split_by_bloom_filter(
            self._nodes.select(*HASH_COLUMNS, "node", "conv_id"),
            sibling_groups,
            HASH_COLUMNS,
        )
        forks = checkpoint_and_cleanup(
            candidates.join(sibling_groups.hint("merge"), HASH_COLUMNS)
        )

        parents = forks.select(*HASH_COLUMNS, "node", "conv_id", "last_rank")
        with_parent = spread_join(
            branches,
            parents.toDF(*PARENT_HASH_COLUMNS, "fork", "fork_conv_id", "last_rank"),
            PARENT_HASH_COLUMNS,
        )
        next_branches = branches.selectExpr("rank - 1 AS rank", "node AS later").hint(
            "merge"
        )
        siblings = with_parent.join(next_branches, "rank", "left").selectExpr(
            "node",
            "fork",
            "fork_conv_id",
            "IF(rank < last_rank, later, NULL) AS next_branch",
        )
        return siblings.unionByName(
            forks.select("node", "n_branches", "first_branch"), allowMissingColumns=True
        )

    def _linked(self) -> DataFrame:
        """Return the nodes, sorted within blocks, with their parent, child count and the successors of both arcs."""
        branch_links = self._far_links().selectExpr(
            "*", f"node DIV {_BLOCK_TURNS} AS block"
        )
        combined = (
            self._nodes.drop(*PARENT_HASH_COLUMNS)
            .unionByName(branch_links, allowMissingColumns=True)
            .repartition("block")
        )
        merge_exprs = (
            F.max(name).alias(name)
            for name in combined.columns
            if name not in ("block", "node")
        )
        with_neighbours = (
            combined.groupBy("block", "node")
            .agg(*merge_exprs)
            .selectExpr(
                "*",
                f"lead(follows, 1, false) {_BLOCK_WINDOW} AS is_followed",
                f"IF(follows, lag(conv_id) {_BLOCK_WINDOW}, fork_conv_id) AS parent_conv_id",
                f"IF(follows, lag(first_branch) {_BLOCK_WINDOW}, next_branch) AS next_sibling",
            )
        )
        linked_nodes = with_neighbours.selectExpr(
            *(
                "node",
                *HASH_COLUMNS,
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_ends",
            ),
            "(n_convs - 1) * tokens AS saved",
            "bigint(is_followed) + coalesce(n_branches, 0) AS n_children",
            "IF(is_followed, 2 * node + 2, coalesce(2 * first_branch, 2 * node + 1)) AS after_entering",
            "coalesce(2 * next_sibling, 2 * IF(follows, node - 1, fork) + 1) AS after_leaving",
        )
        return checkpoint_and_cleanup(linked_nodes)


def _build_euler_tour(linked_nodes: DataFrame) -> DataFrame:
    """Emit each node's entry arc ``2 * node``, which carries its weights, and its exit arc ``2 * node + 1``."""
    return linked_nodes.selectExpr(
        """stack(2,
            2 * node, after_entering, bigint(n_children = 0), coalesce(saved, 0),
            2 * node + 1, after_leaving, 0L, 0L) AS (element, next, leaves, saved)""",
        "1L AS position",
    )
