"""Score documents for toxicity with a recurrent network trained on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from linemill.arguments import require_positive
from linemill.llm.arrays import reduce_rows, text_slices
from linemill.llm.frames import checkpoint_and_cleanup, apply_text_udf
from linemill.llm.shingles import compute_shingle_sets
from linemill.llm.window_classifier import WindowClassifier
from linemill.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words

THRESHOLD = 0.7

# Fraction of the sample allocated to non-toxic and toxic texts, given enough of both.
_LABEL_SAMPLE_FRACTIONS = {0: 0.75, 1: 0.25}
# Only sample a text if this many texts of its size would fit in its label's byte budget.
_MIN_TEXTS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. If the training data lacks a class, ``classifier`` is None and all texts score ``constant``."""

    classifier: WindowClassifier | None
    constant: float = 0.0

    def score(self) -> Column:
        """Return the highest toxicity probability (0 to 1) of any ``text`` window. Null or wordless text scores 0."""
        if self.classifier is None:
            return lit(self.constant)
        return apply_text_udf(
            lambda texts: pa.array(self.classifier.scores(texts)), "DOUBLE"
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_texts: int = 8000,
    sample_bytes: int = 16 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The network is trained on full texts, limited to ``sample_texts`` texts and ``sample_bytes`` bytes in total.
    Sampling is by text hash, so the model is independent of IDs and partitioning. Toxic texts are allocated a
    quarter of both limits, and any text larger than a sixteenth of its label's byte budget is excluded.

    Exact duplicates count once, and are toxic if any copy is labelled toxic. Sampled texts are then deduplicated by
    label and minimum 5-word shingle hash, which near-duplicates usually share. Null labels, IDs and texts are
    ignored. If only toxic texts remain, every text scores 0.5; if no toxic texts remain, every text scores 0.
    """
    require_positive(sample_texts=sample_texts, sample_bytes=sample_bytes)
    texts_df = documents.select("doc_id", "text", xxhash64("text").alias("key"))
    sizes_df = texts_df.select(
        "doc_id", "key", octet_length("text").alias("bytes")
    ).filter("bytes > 0")
    labelled_df = sizes_df.join(
        labels.selectExpr("doc_id", "int(toxic) AS toxic").filter("toxic IN (0, 1)"),
        "doc_id",
    )
    distinct_df = checkpoint_and_cleanup(
        labelled_df.groupBy("key").agg(
            F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes")
        )
    )
    sampled_keys = pa.concat_tables(
        _take_first_by_key(
            distinct_df.filter(col("toxic") == label),
            int(fraction * sample_texts),
            int(fraction * sample_bytes),
        )
        for label, fraction in _LABEL_SAMPLE_FRACTIONS.items()
    )
    sample_df = texts_df.join(
        broadcast(documents.sparkSession.createDataFrame(sampled_keys)), "key"
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            train_set = _drop_near_duplicates(
                pa.Table.from_batches(batches).sort_by("key")
            )
            targets = np.asarray(train_set["toxic"])
            model_bytes = (
                len(set(targets)) == 2
                and WindowClassifier.fit(
                    train_set["text"].combine_chunks(), targets, seed
                ).saved()
            )
            yield pa.record_batch(
                {"saved": [model_bytes or b""], "has_toxic": [targets.any()]}
            )

    # Train on the bounded sample in an executor task, since the driver of a long-running job has little spare memory.
    single_partition_df = (
        sample_df.select("key", "text", "toxic").distinct().repartition(1)
    )
    ((model_bytes, has_toxic),) = single_partition_df.mapInArrow(
        fit_partition, "saved BINARY, has_toxic BOOLEAN"
    ).collect() or [(b"", False)]
    return (
        ToxicityModel(WindowClassifier.loaded(model_bytes))
        if model_bytes
        else ToxicityModel(None, 0.5 * has_toxic)
    )


def _take_first_by_key(df: DataFrame, max_texts: int, max_bytes: int) -> pa.Table:
    candidates = (
        df.filter(col("bytes") <= max_bytes // _MIN_TEXTS)
        .orderBy("key")
        .limit(max_texts)
        .toArrow()
    )
    return candidates.filter(np.cumsum(candidates["bytes"]) <= max_bytes)


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Deduplicate by label and minimum shingle hash, and drop texts with no words.

    Otherwise, the words of a heavily duplicated text would appear predictive of its label.
    """
    dedup_keys = [np.empty((0, 3), np.int64)]
    for row_slice in text_slices(sample["text"]):
        texts = sample["text"][row_slice]
        min_hashes = reduce_rows(np.minimum, *compute_shingle_sets(texts, 5)).view(
            np.int64
        )
        has_words = Words(texts, WHITE_SPACE_AND_PUNCTUATION).counts > 0
        dedup_keys.append(
            np.column_stack([has_words, sample["toxic"][row_slice], min_hashes])
        )
    unique_keys, first_indices = np.unique(
        np.concatenate(dedup_keys), axis=0, return_index=True
    )
    return sample.take(first_indices[unique_keys[:, 0] == 1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each row's :meth:`~ToxicityModel.score` as ``toxicity``, replacing any existing column with that name.

    The score depends only on the text, so duplicate rows get the same score. Empty input produces empty output.
    No shuffle is required. All windows of a text are scored, regardless of its length.
    """
    return documents.withColumn("toxicity", model.score())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows with null or empty text are kept."""
    return documents.filter(model.score() < threshold)
