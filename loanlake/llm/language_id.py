"""Language identification by lowest cross-entropy under per-language character models.

A holdout set of labelled texts is first scored by models trained on the rest. These scores
calibrate each language's rejection threshold and the softmax temperature that converts
cross-entropies to confidence scores. The final models are then trained on all labelled texts.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.draws import deterministic_uniform
from loanlake.llm.character_models import (
    CharacterModels,
    count_ngrams,
    estimate,
    normalize_text,
)
from loanlake.llm.corpus import pack_columns, unpack_columns, text_or_empty
from loanlake.llm.expressions import bind
from loanlake.llm.tasks import as_lists, apply_in_slices, share
from loanlake.scale.stored import store
from loanlake.storage import scratch

UNDETERMINED = "und"

# Grid of softmax inverse temperatures searched during calibration.
_INVERSE_TEMPERATURES = [2 ** (step / 2) for step in range(-10, 3)]

# A rejection threshold is at least this multiple of the holdout median, even for tiny samples.
_MIN_MARGIN = 1.25


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated character models.

    Attributes:
        models: One model per language.
        limits: Per-language rejection thresholds, in length-adjusted bits per character.
        sharpness: Inverse temperature of the softmax that converts cross-entropies to confidence.
    """

    models: CharacterModels
    limits: list[float]
    sharpness: float


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    max_ngrams: int = 1_000_000,
    holdout_fraction: float = 0.1,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        order: Characters per n-gram.
        max_ngrams: Maximum number of n-grams across all models. Each takes up to 32 bytes, so
            this bounds the broadcast size.
        holdout_fraction: Fraction of texts held out for calibration. Duplicate texts are assigned
            to the same split.
        false_rejection_rate: Fraction of in-language texts that may be rejected.
    """
    examples = labelled_df.where(
        F.isnotnull("lang") & _has_letter(F.col("text"))
    ).select(
        F.col("lang").cast("string"),
        (deterministic_uniform("text") < holdout_fraction).alias("calibrates"),
        normalize_text(F.col("text")).alias("text"),
    )
    with scratch.scope(labelled_df.sparkSession):
        counts = store(count_ngrams(examples, order)).frame
        initial_models = estimate(counts.where("NOT calibrates"), order, max_ngrams)
        thresholds, inv_temperature = _calibrate(
            examples.where("calibrates"), initial_models, false_rejection_rate
        )
        models = estimate(counts, order, max_ngrams)
    return LanguageIdentifier(
        models,
        [thresholds.get(lang, math.inf) for lang in models.languages],
        inv_temperature,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each document independently, using its full text.

    Adds these columns:

    - ``closest_lang`` and ``cross_entropy``: the language with the lowest cross-entropy (ties
      broken by name) and that cross-entropy in bits per character;
    - ``score``: the calibrated probability of that language among the known languages;
    - ``rejected``: whether the length-adjusted cross-entropy exceeds that language's threshold;
    - ``lang_pred``: the closest language, or ``und`` if the text is rejected.

    Text that is null or has no letters is rejected, with ``und`` as its closest language, a null
    cross-entropy and a score of 0. The same applies to all texts if no language was fitted.
    """
    text = text_or_empty()
    df = pack_columns(
        docs, normalize_text(text).alias("text"), _has_letter(text).alias("lettered")
    )
    df = _with_entropies(df, identifier.models)
    min_entropy = F.when(F.col("lettered"), F.array_min("entropies"))
    best_index = (F.array_position("entropies", min_entropy) - 1).cast("int")
    closest_lang = F.get(
        F.lit(identifier.models.languages).cast("array<string>"), best_index
    )
    threshold = F.get(F.lit(identifier.limits).cast("array<double>"), best_index)
    is_accepted = F.coalesce(
        _length_adjusted_entropy(min_entropy) <= threshold, F.lit(False)
    )
    return unpack_columns(
        df,
        {
            "closest_lang": F.coalesce(closest_lang, F.lit(UNDETERMINED)),
            "cross_entropy": min_entropy,
            "score": F.zeroifnull(
                F.exp(_log_probability(min_entropy, identifier.sharpness))
            ),
            "rejected": ~is_accepted,
            "lang_pred": F.when(is_accepted, closest_lang).otherwise(UNDETERMINED),
        },
    )


def _calibrate(
    holdout_df: DataFrame, models: CharacterModels, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language rejection thresholds and the maximum-likelihood inverse temperature."""
    if not models.languages:
        return {}, 1.0
    label_position = F.array_position(F.lit(models.languages), F.col("lang")).cast(
        "int"
    )
    lang_stats = (
        _with_entropies(holdout_df.where(F.col("lang").isin(models.languages)), models)
        .withColumn("own", F.element_at("entropies", label_position))
        .groupBy("lang")
        .agg(
            # Rounding keeps the cardinality low enough for exact quantiles at any scale.
            F.percentile(
                F.round(_length_adjusted_entropy(F.col("own")), 2),
                [0.5, 1 - false_rejection_rate],
            ),
            F.array(
                *(
                    F.sum(_log_probability(F.col("own"), beta))
                    for beta in _INVERSE_TEMPERATURES
                )
            ),
        )
        .collect()
    )
    thresholds = {
        lang: max(upper, _MIN_MARGIN * median)
        for lang, (median, upper), _ in lang_stats
    }
    log_likelihoods = [
        round(sum(terms), 6) for terms in zip(*(row[2] for row in lang_stats))
    ]
    return thresholds, (
        _INVERSE_TEMPERATURES[log_likelihoods.index(max(log_likelihoods))]
        if log_likelihoods
        else 1.0
    )


def _with_entropies(df: DataFrame, models: CharacterModels) -> DataFrame:
    """Replace the normalised ``text`` column with its ``length`` and per-language ``entropies``."""
    get_models = share(df.sparkSession, models)

    def score_batch(texts: pa.Array) -> pa.Array:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        bits = get_models().cross_entropies(strings)
        entropies = as_lists(bits.ravel(), [bits.shape[1]] * len(strings))
        lengths = pa.array(map(len, strings), pa.int64())
        return pa.StructArray.from_arrays([lengths, entropies], ["length", "entropies"])

    scores = apply_in_slices(
        score_batch,
        "length bigint, entropies array<double>",
        F.col("text").cast("binary"),
    )
    return df.withColumn("text", scores).select("*", "text.*").drop("text")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _length_adjusted_entropy(entropy: Column) -> Column:
    """Scale down the cross-entropy of short texts to allow for their higher variance."""
    return entropy / (1 + F.pow(F.greatest("length", F.lit(1)), -0.5))


def _log_probability(entropy: Column, inv_temperature: float) -> Column:
    """Return the log-softmax for one of a text's entropies, scaling logits by ``sqrt(length)``."""
    scale = inv_temperature * F.sqrt("length")

    def log_softmax(min_entropy: Column) -> Column:
        sum_exp = F.aggregate(
            "entropies",
            F.lit(0.0),
            lambda acc, x: acc + F.exp(scale * (min_entropy - x)),
        )
        return scale * (min_entropy - entropy) - F.log(sum_exp)

    return bind(F.array_min("entropies"), log_softmax)
