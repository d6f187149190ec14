"""Identify a text's language by choosing the character model with the lowest cross-entropy."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from linemill.arguments import require_positive
from linemill.functions.literals import sql_array
from linemill.llm.frames import checkpoint_and_cleanup
from linemill.llm.kneser_ney import CharacterModels, count_grams

UNDETERMINED = "und"

# One in this many labelled texts is held out to calibrate models trained on the rest.
_CALIBRATION_PART = 8
_SHARPNESS_GRID = 2.0 ** np.arange(-4, 1.5, 0.5)
_ENTROPY_STEP = 0.01
# Rejection threshold in bits per character when too few texts were held out: a uniform choice among 256 characters.
_UNCALIBRATED_LIMIT = 8.0
_RESULT_TYPE = (
    "STRUCT<lang_pred: STRING, score: DOUBLE, cross_entropy: DOUBLE, rejected: BOOLEAN>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models, their cross-entropy rejection thresholds, and the softmax sharpness (inverse temperature)."""

    models: CharacterModels
    limits: tuple[float, ...]
    sharpness: float


def _log_loss_expr(entropy: str, sharpness: float) -> str:
    """Build SQL for the negative log probability of the language whose value in ``entropies`` is ``entropy``.

    Characters are not independent, so entropy differences are scaled by the square root of the character count.
    """
    scale = f"{sharpness}D * sqrt(characters)"
    min_entropy = "array_min(entropies)"
    normalizer = f"aggregate(entropies, 0D, (sum, other) -> sum + exp({scale} * ({min_entropy} - other)))"
    return f"({scale} * ({entropy} - {min_entropy}) + ln({normalizer}))"


def fit_languages(
    documents: DataFrame,
    order: int = 5,
    most_resident: int = 1 << 20,
    rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a ``lang`` and at least one letter, including duplicate rows.

    The models keep every n-gram. ``most_resident`` limits the number of entries sent to each task and does not
    affect results. The score and the threshold that rejects ``rejection_rate`` of a language's own texts are
    calibrated on a one-eighth holdout, using models trained on the rest. The final models are trained on all texts.
    """
    require_positive(order=order, most_resident=most_resident)
    if not 0 < rejection_rate < 1:
        raise ValueError(
            f"rejection_rate must lie between 0 and 1, not {rejection_rate!r}"
        )
    is_holdout = pmod(xxhash64("text"), _CALIBRATION_PART) == 0
    labelled = documents.where(col("lang").isNotNull()).select(
        "text", "lang", is_holdout.alias("set_aside")
    )
    counts = checkpoint_and_cleanup(count_grams(labelled, order))
    calibration_models = CharacterModels.estimate(
        counts.where("NOT set_aside"), order, most_resident
    )
    thresholds, sharpness = _calibrate(
        calibration_models, labelled.where("set_aside"), rejection_rate
    )
    models = CharacterModels.estimate(counts, order, most_resident)
    ordered_thresholds = tuple(
        thresholds.get(language, _UNCALIBRATED_LIMIT)
        for language in models.resident.languages
    )
    return LanguageIdentifier(models, ordered_thresholds, sharpness)


def _calibrate(
    models: CharacterModels, holdout: DataFrame, rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's rejection threshold and the sharpness that minimizes log loss.

    Only one histogram per language is collected to the driver.
    """
    if not models.resident.languages:
        return {}, 1.0
    label_index = f"int(array_position({sql_array(models.resident.languages, 'STRING')}, row.lang)) - 1"
    label_entropy = f"IF(characters > 0, get(entropies, {label_index}), NULL) AS own"
    losses = array(
        *(
            expr(f"sum({_log_loss_expr('own', sharpness)})")
            for sharpness in _SHARPNESS_GRID
        )
    )
    scored = models.with_entropies(holdout).selectExpr("*", "row.lang", label_entropy)
    binned = scored.groupBy("lang", expr(f"ceil(own / {_ENTROPY_STEP}) AS step"))
    histogram = (
        binned.agg(count("*").alias("texts"), losses.alias("losses"))
        .toArrow()
        .drop_null()
        .to_pandas()
    )

    thresholds = {}
    for lang, bins in histogram.sort_values("step").groupby("lang"):
        min_accepted = math.ceil((bins["texts"].sum() + 1) * (1 - rejection_rate))
        eligible_bins = bins["step"][bins["texts"].cumsum() >= min_accepted]
        if len(eligible_bins):
            thresholds[lang] = eligible_bins.iloc[0] * _ENTROPY_STEP
    return thresholds, (
        float(_SHARPNESS_GRID[histogram["losses"].sum().argmin()])
        if len(histogram)
        else 1.0
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, scoring each ``text`` without truncation.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per character; ties go to the name
    that sorts first. ``score`` is its probability among the trained languages. ``rejected`` means the text fits
    even that language worse than nearly all of its own texts do, as an unknown language or noise would.

    A text that is null or has no letters is labelled ``und`` and rejected, with score 0 and null cross-entropy.
    The same applies to every text if no language was trained. Duplicate rows get the same result, existing
    columns with these four names are overwritten, and empty input gives empty output.
    """
    undetermined = struct(*map(lit, (UNDETERMINED, 0.0, None, True))).cast(_RESULT_TYPE)
    if languages := identifier.models.resident.languages:
        min_entropy = "array_min(entropies)"
        best_index = f"int(array_position(entropies, {min_entropy})) - 1"
        prediction_expr = f"""struct({sql_array(languages, "STRING")}[{best_index}], exp(-{_log_loss_expr(min_entropy, identifier.sharpness)}),
            {min_entropy}, {min_entropy} > {sql_array(identifier.limits, "DOUBLE")}[{best_index}])"""
        result = when(
            col("characters") > 0, expr(prediction_expr).cast(_RESULT_TYPE)
        ).otherwise(undetermined)
        predictions = identifier.models.with_entropies(documents).select(
            "row", result.alias("result")
        )
    else:
        predictions = documents.select(
            struct("*").alias("row"), undetermined.alias("result")
        )
    row = col("row")
    for name in predictions.schema["result"].dataType.names:
        row = row.withField(name, col("result")[name])
    return predictions.select(row.alias("row")).select("row.*")
