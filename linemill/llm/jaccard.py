"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    octet_length,
    row_number,
    xxhash64,
)

from linemill.arguments import require_positive
from linemill.llm.components import connected_components
from linemill.llm.frames import nest_documents, checkpoint_and_cleanup, text_digest
from linemill.llm.prefixes import LINK_SCHEMA, SET_SCHEMA, PrefixScheme, Tile
from linemill.llm.shingles import SET_ID_BITS, map_counted_shingle_sets
from linemill.operators.joins import split_by_bloom_filter
from linemill.session import get_shuffle_partitions

# A text whose duplicates exceed this total size is deduplicated before being partitioned into blocks.
_COPY_BYTES = 1 << 16
# Approximate maximum number of shingles and signatures per slice.
_SLICE_VALUES = 1 << 20


class JaccardJoin:
    """Find documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``documents`` has ``doc_id`` and ``text``. Words are split on ASCII whitespace, and A-Z is lowercased.
    A text with fewer than ``width`` words is a single shingle. A null text or one without words has no
    shingles and matches nothing. Every row counts as a document, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input gives empty output. Texts are never truncated;
    comparing one takes tens of times its size in memory.

    Identical texts are handled as one set. Sets that share a signature (:mod:`~linemill.llm.prefixes`)
    form *buckets*. A large bucket is split into *slices* of about ``slice_sets`` sets, and a task compares a
    *tile* of two slices. Candidate pairs are never shuffled. ``class_limits`` and ``slice_sets``
    affect only performance.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        class_limits: tuple[int, ...] = (16, 4096),
        slice_sets: int = 256,
    ):
        require_positive(width=width, slice_sets=slice_sets)
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold!r}"
            )
        self._documents = documents
        self._scheme = PrefixScheme(
            Fraction(threshold).limit_denominator(), tuple(sorted(class_limits))
        )
        self._slice_sets = slice_sets

        self._rows = checkpoint_and_cleanup(
            documents.select(
                "doc_id", text_digest(), octet_length("text").alias("bytes")
            )
        )
        self._texts = self._rows.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            expr("nvl(max(bytes), 0) + 32 AS bytes"),
        )
        (text_bytes,) = self._texts.selectExpr("coalesce(sum(bytes), 0)").first()
        self._sets = checkpoint_and_cleanup(
            map_counted_shingle_sets(
                self._thinned(), text_bytes, width, self._scheme.describe, SET_SCHEMA
            )
        )
        load_expr = f"greatest(1D / {slice_sets}, (size(shingles) + size(signatures)) / {_SLICE_VALUES}) AS load"
        self._linkable = self._sets.filter("size(signatures) > 0").selectExpr(
            "* EXCEPT (digest)", load_expr
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

        Each connected component of the similarity graph is identified by its smallest ``doc_id``.
        """
        return self._rows.join(self._text_components, "digest").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size > 0, component_id, doc_id) AS component_id",
            "IF(size > 0, component_size, 1) AS component_size",
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per component, the one with the smallest ``doc_id``, with all its columns."""
        duplicates = self._text_components.filter("size > 0 AND component_size > 1")
        duplicates = checkpoint_and_cleanup(
            duplicates.select("digest", "component", "component_id")
        )
        candidates, unmatched = split_by_bloom_filter(
            nest_documents(self._documents), duplicates, ["digest"]
        )
        joined = candidates.join(duplicates, "digest", "left")
        rank = row_number().over(Window.partitionBy("component").orderBy("digest"))
        representatives = joined.filter(
            "component IS NOT NULL AND doc_id <=> component_id"
        ).withColumn("rank", rank)
        singletons = unmatched.select("row").union(
            joined.filter("component IS NULL").select("row")
        )
        return singletons.union(
            representatives.filter("rank = 1").select("row")
        ).select("row.*")

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``class_id``, the smallest ``doc_id`` with identical text."""
        # Spark can split a frequent text's skewed partition only if the other side is not aggregated in the join stage.
        return self._rows.join(
            checkpoint_and_cleanup(self._texts), "digest"
        ).selectExpr("doc_id", "first_id AS class_id")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts: ``class_id``, the larger ``other_class_id``, and ``similarity``.

        The number of pairs is quadratic in the size of a near-duplicate group. :meth:`groups` avoids that cost.
        """
        singletons = self._linkable.withColumn("component", col("set_id"))
        links = self._compare(
            self._tiles_between_components(singletons), Tile.all_links
        ).distinct()
        class_ids = self._sets.join(self._texts, "digest").select("set_id", "first_id")
        class_links = links.join(class_ids, "set_id").join(
            class_ids.toDF("other_id", "second_id"), "other_id"
        )
        return class_links.selectExpr(
            "least(first_id, second_id) AS class_id",
            "greatest(first_id, second_id) AS other_class_id",
            "similarity",
        )

    def _thinned(self) -> DataFrame:
        """Return all texts, deduplicating those frequent enough to overload a block."""
        frequent = self._texts.filter(f"(copies - 1) * bytes > {_COPY_BYTES}")
        candidates, unmatched = split_by_bloom_filter(
            self._documents.select(text_digest(), "text"), frequent, ["digest"]
        )
        return candidates.distinct().union(unmatched)

    @cached_property
    def _text_components(self) -> DataFrame:
        """The ``digest``, ``size``, ``component``, ``component_id`` and ``component_size`` of each distinct text.

        A linear-cost first pass connects most of each group. The exact pass then only has to compare
        sets that are still in different components.
        """
        initial_components = connected_components(
            self._compare(self._scouting_tiles(), Tile.spanning_links).drop(
                "similarity"
            )
        )
        remaining_links = self._compare(
            self._tiles_between_components(self._labelled(initial_components)),
            Tile.spanning_links,
        )
        components = connected_components(
            initial_components.union(remaining_links.drop("similarity"))
        ).toDF("set_id", "root")
        texts = self._sets.select("digest", "set_id", "size").join(
            self._texts, "digest"
        )
        texts = checkpoint_and_cleanup(
            texts.join(components, "set_id", "left").selectExpr(
                "*", "coalesce(root, set_id) AS component"
            )
        )
        component_aggs = F.min("first_id").alias("component_id"), F.sum("copies").alias(
            "component_size"
        )
        return texts.join(
            checkpoint_and_cleanup(texts.groupBy("component").agg(*component_aggs)),
            "component",
        )

    def _labelled(self, components: DataFrame) -> DataFrame:
        """Return the linkable sets with a ``component`` label that sorts higher for larger components."""
        members = components.union(
            components.selectExpr("component AS node", "component").distinct()
        )
        label = expr(
            f"shiftleft(ceil(log2(count + 1)), {SET_ID_BITS}) | component AS label"
        )
        labels = checkpoint_and_cleanup(
            components.groupBy("component").count().select("component", label)
        )
        labelled = members.join(labels, "component").selectExpr(
            "node AS set_id", "label"
        )
        # Repartition because graph contraction leaves the components in only a few partitions.
        joined = self._linkable.join(labelled.repartition("set_id"), "set_id", "left")
        return joined.selectExpr(
            "* EXCEPT (label)", "coalesce(label, set_id) AS component"
        )

    def _scouting_tiles(self) -> DataFrame:
        """Build the first-pass tiles, assigning each set to one slice for each of its two smallest signatures.

        A few sets in each bucket are replicated to all its slices to connect the components found in each slice.
        """
        members = self._linkable.selectExpr(
            "*", "set_id AS component", "explode(slice(signatures, 1, 2)) AS home"
        )
        bucket_sizes = members.groupBy("home").agg(
            count("*").alias("sets"), ceil(F.sum("load")).alias("slices")
        )
        is_replicated = "pmod(xxhash64(home, set_id), 4 * slices) = 0"
        target_slices = f"IF({is_replicated}, sequence(0L, slices - 1), array(pmod(xxhash64(set_id), slices)))"
        bucketed = members.join(
            checkpoint_and_cleanup(bucket_sizes.filter("sets > 1")), "home"
        )
        return bucketed.selectExpr(
            "*", f"explode({target_slices}) AS slice", "0L AS other_slice"
        )

    def _tiles_between_components(self, sets: DataFrame) -> DataFrame:
        """Build tiles covering every pair of sets that share a signature and belong to different components.

        A signature is assigned to the bucket of the largest component containing it, its ``home``. A set is thus
        shuffled once for all its signatures in that bucket, and home slices need not be compared with each other.
        """
        postings = sets.selectExpr(
            "set_id",
            "component",
            "size",
            "load",
            "inline(arrays_zip(signatures, reaches))",
        )
        postings = postings.withColumnsRenamed(
            {"signatures": "signature", "reaches": "reach"}
        )
        # In a similar pair, the smaller set's overlap bound (reach) is high enough to match a set of its own size.
        can_be_smaller_set = self._scheme.is_similar(
            col("reach").cast("long"), col("size"), col("size")
        )
        shared_signatures = checkpoint_and_cleanup(
            postings.groupBy("signature")
            .agg(
                F.max("component").alias("home"),
                F.min("component").alias("low"),
                F.max(can_be_smaller_set).alias("suits"),
            )
            .filter("home > low AND suits")
            .select("signature", "home")
        )
        shared_postings = split_by_bloom_filter(
            postings, shared_signatures, ["signature"]
        )[0].join(shared_signatures, "signature")
        members = checkpoint_and_cleanup(
            shared_postings.select("home", "set_id", "component", "load").distinct()
        )
        slice_counts = members.groupBy("home").agg(
            expr("ceil(sum(load) FILTER (WHERE component != home)) AS guest_slices"),
            expr("ceil(sum(load) FILTER (WHERE component = home)) AS home_slices"),
        )
        slice_assignments = members.join(
            checkpoint_and_cleanup(slice_counts), "home"
        ).selectExpr(
            "home",
            "set_id",
            "component",
            "IF(component = home, guest_slices + pmod(xxhash64(set_id), home_slices),"
            " pmod(xxhash64(set_id), guest_slices)) AS own",
            "guest_slices + IF(component = home, 0, home_slices) AS met_slices",
        )
        # A set may be in very many buckets. Replicate it once per salt here, and once per bucket only after the join.
        salt = (
            f"pmod(xxhash64(home), {get_shuffle_partitions(sets.sparkSession)}) AS salt"
        )
        salts = (
            members.selectExpr("set_id", salt)
            .groupBy("set_id")
            .agg(collect_set("salt").alias("salts"))
        )
        salted_sets = split_by_bloom_filter(self._linkable, members, ["set_id"])[
            0
        ].join(salts.hint("merge"), "set_id")
        return (
            salted_sets.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
            .join(
                slice_assignments.selectExpr("*", salt).hint("merge"),
                ["set_id", "salt"],
            )
            .selectExpr(
                "*", "explode(array_remove(sequence(0L, met_slices - 1), own)) AS met"
            )
            .selectExpr(
                "*", "least(own, met) AS slice", "greatest(own, met) AS other_slice"
            )
        )

    def _compare(
        self, tiles: DataFrame, find_links: Callable[[Tile], pa.Table]
    ) -> DataFrame:
        # Group by a hash to force a shuffle. Grouping by the three columns would keep a bucket's tiles in the join task.
        scheme = self._scheme
        tile_key = xxhash64("home", "slice", "other_slice").alias("tile")
        tile_sets = tiles.select(
            tile_key, "set_id", "component", "size", "shingles", "signatures", "reaches"
        )
        return tile_sets.groupBy("tile").applyInArrow(
            lambda sets: find_links(Tile(sets, scheme)), LINK_SCHEMA
        )
