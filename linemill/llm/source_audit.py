"""Audit vocabulary differences between corpus sources using integer arithmetic.

Within a language, each source has a smoothed relative frequency, in parts per billion, for every vocabulary term.
Two frequencies ``p`` and ``q`` are compared with Pearson's chi-square term ``(p - q) ** 2 / q``, rounded down. Terms
that never occur in a source all have the same *baseline* frequency there, so they are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from linemill.arguments import require_positive
from linemill.llm.frames import spread_join, checkpoint_and_cleanup
from linemill.llm.iceberg import frequent_term_counts

SCALE = 1_000_000_000

_GROUP_COLUMNS = ["lang", "source"]
_PAIR_SCHEMA = "lang STRING, source STRING, item STRING, value BIGINT"


def _term_frequency_sql(count: str, total: str) -> str:
    """Build SQL for a term's frequency smoothed over ``n_terms``. Decimals are slow, so only counts over 9e9 use them."""
    scaled = (
        f"CAST({count} + 1 AS {dtype}) * {SCALE} DIV ({total} + n_terms)"
        for dtype in ("BIGINT", "DECIMAL(20, 0)")
    )
    return f"1 + IF({count} < {2**63 // SCALE - 1}, {', '.join(scaled)})"


class SourceAudit:
    """Compare the sources of each language on the terms found in at least ``min_documents`` of its documents.

    ``documents`` must have ``text``, ``lang`` and ``source`` columns, with nulls treated as empty strings; other
    columns are ignored. Every row, including duplicates, counts as a document and is read in full. Sources with no
    terms are still included. For a term with ``count`` occurrences out of ``N`` occurrences of all ``V`` vocabulary
    terms, the smoothed frequency is ``1 + floor(10 ** 9 * (count + 1) / (N + V))``.

    Both reports have ``lang``, ``source``, ``item``, ``value`` and a 1-based ``rank`` within the source, ordered by
    descending value with ties broken by the item's UTF-8 bytes. Empty input produces empty output.
    """

    def __init__(self, documents: DataFrame, min_documents: int = 3):
        terms_df = frequent_term_counts(documents, min_documents)
        lang_count_sql = (
            "aggregate(uses.count, 0L, (sum, count) -> sum + count) AS lang_count"
        )
        counts_df = terms_df.selectExpr("*", lang_count_sql).selectExpr(
            "lang", "term", "lang_count", "posexplode(uses) AS (at, use)"
        )
        counts_df = counts_df.selectExpr(
            "lang",
            "use.source",
            "use.count",
            "bigint(at = 0) AS terms",
            "term",
            "lang_count",
        )

        zeros_df = documents.selectExpr(
            *(f"coalesce({name}, '') AS {name}" for name in _GROUP_COLUMNS), "0L", "0L"
        )
        totals_df = (
            counts_df.select(*_GROUP_COLUMNS, "count", "terms")
            .union(zeros_df)
            .groupBy(_GROUP_COLUMNS)
            .sum("count", "terms")
        )
        groups_df = checkpoint_and_cleanup(
            totals_df.toDF(*_GROUP_COLUMNS, "total", "terms")
        )
        langs_df = groups_df.groupBy("lang").agg(
            F.sum("total"), F.sum("terms"), F.count("*")
        )
        langs_df = checkpoint_and_cleanup(
            langs_df.toDF("lang", "lang_total", "n_terms", "n_sources")
        )
        self._groups = checkpoint_and_cleanup(
            spread_join(groups_df.drop("terms"), langs_df, ["lang"])
        )
        self._shares = spread_join(counts_df, self._groups, _GROUP_COLUMNS).selectExpr(
            "*", f"{_term_frequency_sql('count', 'total')} AS p"
        )

    def marked_terms(self, top: int = 200) -> DataFrame:
        """Return the ``top`` terms occurring in each source that are most overrepresented relative to its language."""
        require_positive(top=top)
        overrepresented_df = self._shares.selectExpr(
            "*", f"{_term_frequency_sql('lang_count', 'lang_total')} AS q"
        ).filter("p > q")
        scored_df = overrepresented_df.selectExpr(
            *_GROUP_COLUMNS, "term AS item", "(p - q) * (p - q) DIV q AS value"
        )
        return _rank_items(scored_df).filter(col("rank") <= top)

    def divergences(self, tile_terms: int = 8192, tile_sources: int = 64) -> DataFrame:
        """Return each source's chi-square divergence from every other source in its language, over the vocabulary.

        Each task sums a *tile* of about ``tile_terms`` terms for two blocks of about ``tile_sources`` sources, so
        pairs are generated once per tile rather than once per term. The tile sizes do not affect the result.
        """
        require_positive(tile_terms=tile_terms, tile_sources=tile_sources)
        num_bands = f"(n_terms DIV {tile_terms} + 1)"
        num_blocks = f"(n_sources DIV {tile_sources} + 1)"
        common_cols = (
            *_GROUP_COLUMNS,
            "n_sources",
            f"pmod(xxhash64(source), {num_blocks}) AS block",
        )
        freqs_df = self._shares.selectExpr(
            *common_cols, f"pmod(xxhash64(term), {num_bands}) AS band", "term", "p"
        )
        banded_df = self._groups.selectExpr(
            "*", f"explode(sequence(0L, {num_bands} - 1)) AS band"
        )
        baseline_sql = f"IF(n_terms = 0, 1, {_term_frequency_sql('0', 'total')}) AS p"
        baselines_df = banded_df.selectExpr(
            *common_cols,
            "band",
            baseline_sql,
            "IF(band = 0, n_terms, 0) AS counted_terms",
        )
        cells_df = freqs_df.unionByName(baselines_df, allowMissingColumns=True)
        replicated_df = cells_df.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks} - 1)) AS met"
        )
        tiles_df = replicated_df.selectExpr(
            "* EXCEPT (met, n_sources)",
            "least(block, met) AS low",
            "greatest(block, met) AS high",
        )
        partial_sums_df = tiles_df.groupBy("lang", "band", "low", "high").applyInArrow(
            _compute_tile_divergences, _PAIR_SCHEMA
        )
        return _rank_items(
            partial_sums_df.groupBy(*_GROUP_COLUMNS, "item").agg(
                F.sum("value").alias("value")
            )
        )


def _rank_items(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(_GROUP_COLUMNS).orderBy(desc("value"), "item")
        ),
    )


def _compute_tile_divergences(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the divergence of each source pair it covers.

    The first band counts all terms at the baseline frequency. Every band then corrects for its own terms.
    """
    baseline_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    baselines = np.asarray(baseline_rows["p"])
    block_ids = np.asarray(baseline_rows["block"])
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    freqs = np.repeat(baselines[:, None], len(terms.dictionary), axis=1)
    freqs[pc.index_in(term_rows["source"], baseline_rows["source"]), terms.indices] = (
        term_rows["p"]
    )

    is_diagonal = tile["low"][0] == tile["high"][0]
    left, right = np.nonzero(
        ~np.eye(len(baselines), dtype=bool)
        if is_diagonal
        else block_ids[:, None] != block_ids
    )
    baseline_weight = baseline_rows["counted_terms"][0].as_py() - len(terms.dictionary)
    values = _chi_square_term(baselines[left], baselines[right]) * baseline_weight
    for source in np.unique(left):
        values[left == source] += _chi_square_term(
            freqs[source], freqs[right[left == source]]
        ).sum(axis=1)
    key_cols = {name: baseline_rows[name].take(left) for name in _GROUP_COLUMNS}
    return pa.table(
        {**key_cols, "item": baseline_rows["source"].take(right), "value": values}
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
