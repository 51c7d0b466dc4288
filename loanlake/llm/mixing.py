"""Sample a corpus to target token shares by source, language and topic, using native Spark only.

Documents are aggregated into cells, one per combination of dimension levels. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then rescales the cells one dimension at a time until
all marginals match their targets. A cell's final weight is its sampling rate. Rates are capped, and
the other cells of a level compensate for those at the cap (Deville and Särndal, 1992).

Cells are never collected to the driver, so their number is not limited.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loanlake.functions.draws import deterministic_uniform
from loanlake.llm.corpus import pack_columns, unpack_columns, text_or_empty
from loanlake.llm.expressions import bind, words
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store, stored_result
from loanlake.storage import scratch

# Either a weight per level, or an exponent applied to each level's token count: 1 preserves the
# corpus distribution and 0 makes it uniform. Only the ratios within a dimension matter.
Target = Mapping[object, float] | float

# Upweights underrepresented sources, languages and topics.
SMOOTHED_MIXTURE = {"topic": 0.7, "lang": 0.7, "source": 0.5}

_KEYWORD_BYTES = 7


@dataclass(frozen=True)
class RakingConfig:
    """Sample size and convergence settings for raking.

    Attributes:
        token_share: Expected sample size, as a fraction of the tokens eligible under the targets.
        max_copies: Maximum copies of a document in the sample. With 1, rates are probabilities.
        tolerance: Stop when no marginal error exceeds this fraction of the tokens.
        least_progress: Also stop when an iteration's relative error reduction is below this.
    """

    token_share: float = 0.5
    max_copies: int = 1
    tolerance: float = 0.005
    least_progress: float = 0.05


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates.

    Attributes:
        dimensions: The columns that define a cell.
        rates: One row per ``cell`` (a struct of its levels), with its ``tokens`` and ``rate``.
    """

    dimensions: list[str]
    rates: Stored


def add_mixing_features(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus without tokenizer counts or topic labels.

    Word count approximates token count. The topic is the document's most frequent long word, hashed
    into ``topics`` buckets. It is null if the text has no long word.
    """
    features = bind(
        words(text_or_empty()),
        lambda doc_words: F.array(
            F.struct(
                F.size(doc_words).cast("bigint").alias("n_tokens"),
                F.pmod(_top_keyword_hash(doc_words), topics).alias("topic"),
            )
        ),
    )
    rows = pack_columns(docs, "text").select("row", F.inline(features))
    return unpack_columns(rows, {name: F.col(name) for name in ("n_tokens", "topic")})


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    raking: RakingConfig = RakingConfig(),
) -> Mixture:
    """Fit sampling rates by raking ``n_tokens`` to the per-column targets.

    Null is treated as a regular level, and levels missing from a mapping are excluded. A level with
    too few tokens for its share is sampled in full, and the others cover the shortfall. Conflicting
    targets trigger a warning, and the last one takes precedence.
    """
    if not targets or not 0 < raking.token_share <= raking.max_copies:
        raise ValueError(
            "give a target, and a token share above 0 and up to max_copies"
        )
    return Mixture(list(targets), _fit_sampling_rates(docs, targets, raking))


def assign_sample_counts(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's sampling ``rate`` and its number of ``copies`` in the sample.

    ``copies`` is the stochastically rounded rate. The random draw depends only on the seed, id and
    text, so duplicate rows get the same result. The rate is 0 for documents with no tokens or whose
    cell was not seen during fitting.
    """
    rows = pack_columns(
        docs,
        _cell_key(mixture.dimensions),
        (F.col("n_tokens") > 0).alias("has_tokens"),
        deterministic_uniform("doc_id", "text", seed=seed).alias("draw"),
    )
    rates = mixture.rates.narrowed_to(mixture.rates.frame.select("cell", "rate"))
    rate = F.zeroifnull(F.when(F.col("has_tokens"), F.col("rate")))
    return unpack_columns(
        lookup_join(rows, rates, ["cell"], "left"),
        {"rate": rate, "copies": F.floor(rate + F.col("draw")).cast("int")},
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the sampled rows with their ``rate``, repeated per :func:`assign_sample_counts`."""
    rows = pack_columns(assign_sample_counts(docs, mixture, seed))
    repeated = rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("row.copies")))
    )
    return unpack_columns(repeated, {})


@stored_result
def _fit_sampling_rates(
    docs: DataFrame, targets: Mapping[str, Target], raking: RakingConfig
) -> DataFrame:
    tokens = F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
    eligible = (
        docs.groupBy(_cell_key(list(targets))).agg(tokens).where(F.col("tokens") > 0)
    )
    for dimension, target in targets.items():
        eligible = eligible.where(_target_share(target, F.col("cell")[dimension]) > 0)
    cells = store(eligible.withColumn("weight", F.lit(float(raking.token_share))))
    target_margins = {
        name: _target_tokens(cells.frame, name, target, raking)
        for name, target in targets.items()
    }

    error = math.inf
    while cells.row_count and error > raking.tolerance:
        prev_error, prev_cells = error, cells
        cells, error = _run_raking_iteration(
            cells.frame, target_margins, raking.max_copies
        )
        prev_cells.release()
        if error > max(raking.tolerance, (1 - raking.least_progress) * prev_error):
            warnings.warn(
                f"the targets conflict over {error:.2%} of the tokens", stacklevel=4
            )
            break
    rate = F.least("weight", F.lit(float(raking.max_copies)))
    return cells.frame.select("cell", "tokens", rate.alias("rate"))


def _cell_key(dimensions: list[str]) -> Column:
    return F.struct(*dimensions).alias("cell")


def _level_key(dimension: str) -> Column:
    """Wrap a cell's level in a struct to make a null-safe join key."""
    return F.struct(F.col("cell")[dimension].alias("value")).alias("level")


def _target_share(target: Target, level: Column) -> Column:
    """Return a level's unnormalized target share, given its ``tokens``."""
    if not isinstance(target, Mapping):
        return F.pow("tokens", target)
    weights = {
        name: float(weight) for name, weight in target.items() if name is not None
    }
    weight_map = F.create_map(
        *(F.lit(part) for pair in weights.items() for part in pair)
    )
    weight = F.try_element_at(weight_map, level) if weights else F.lit(0.0)
    return F.when(level.isNull(), float(target.get(None, 0))).otherwise(weight)


def _target_tokens(
    cells: DataFrame, dimension: str, target: Target, raking: RakingConfig
) -> Column:
    """Return each ``level``'s token target, scaled to fill the sample and capped at capacity."""
    levels = cells.groupBy(_level_key(dimension)).agg(F.sum("tokens").alias("tokens"))
    share = _target_share(target, F.col("level.value"))
    capacity = F.col("tokens") * raking.max_copies
    scale = 0.0
    while True:
        has_capacity = scale * share < capacity
        capped_tokens = F.when(has_capacity, 0).otherwise(capacity)
        remaining_tokens = F.sum(F.col("tokens") * raking.token_share - capped_tokens)
        required_scale, next_cap_scale = levels.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(has_capacity, share))),
            F.min(F.when(has_capacity, capacity / share)),
        ).first()
        if required_scale is None or required_scale <= max(next_cap_scale, scale):
            return F.least((required_scale or scale) * share, capacity)
        scale = required_scale


def _run_raking_iteration(
    cells: DataFrame, target_margins: Mapping[str, Column], max_copies: int
) -> tuple[Stored, float]:
    """Rescale each dimension in turn. Return the cells and the largest relative marginal error."""
    tokens, weight = F.col("tokens"), F.col("weight")
    max_error = 0.0
    with scratch.scope(cells.sparkSession) as retained_paths:
        for dimension, target_tokens in target_margins.items():
            margins = cells.groupBy(_level_key(dimension)).agg(
                F.sum(tokens).alias("tokens"),
                F.sum(tokens * F.least(weight, F.lit(max_copies))).alias("expected"),
                F.sum(F.when(weight < max_copies, tokens * weight)).alias("can_grow"),
            )
            # Only cells below the rate cap can cover a shortfall.
            shortfall = target_tokens - F.col("expected")
            adjustable = F.when(shortfall > 0, F.col("can_grow")).otherwise(
                F.col("expected")
            )
            factor = (1 + F.zeroifnull(F.try_divide(shortfall, adjustable))).alias(
                "factor"
            )
            error = F.try_divide(F.sum(F.abs(shortfall)), F.sum(target_tokens)).alias(
                "error"
            )
            factors = margins.observe(observation := Observation(), error).select(
                "level", factor
            )
            cells = lookup_join(
                cells.select("*", _level_key(dimension)), store(factors), ["level"]
            ).select("cell", tokens, (weight * F.col("factor")).alias("weight"))
            max_error = max(max_error, observation.get["error"])
        updated_cells = store(cells)
        retained_paths.add(updated_cells.path)
    return updated_cells, max_error


def _top_keyword_hash(all_words: Column) -> Column:
    """Return the hash of the most frequent long word, breaking ties by the highest hash."""

    def most_frequent(hashes: Column) -> Column:
        positions = F.transform(hashes, lambda _, i: i)
        run_ends = F.filter(
            positions, lambda i: ~F.get(hashes, i).eqNullSafe(F.get(hashes, i + 1))
        )

        def pack_runs(ends: Column) -> Column:
            # Pack each run into a long: length in the high 32 bits, last index in the low 32.
            return F.transform(
                ends,
                lambda end, i: F.shiftleft(
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(-1))).cast("bigint"), 32
                )
                + end,
            )

        return F.get(
            hashes,
            F.array_max(bind(run_ends, pack_runs)).bitwiseAND(0xFFFFFFFF).cast("int"),
        )

    keywords = F.filter(all_words, lambda word: F.octet_length(word) >= _KEYWORD_BYTES)
    return bind(
        F.sort_array(F.transform(keywords, lambda word: F.hash(word))), most_frequent
    )
