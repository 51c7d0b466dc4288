"""Subgroup discovery: short rules for loans that default more often than their segment baseline.

A beam search on two thirds of the loans extends the best rule per attribute set, one condition at
a time. Each step scans the data once to build a histogram per rule and attribute, which is used to
evaluate all refinements. The remaining third is held out from the search to validate the rules.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.draws import deterministic_uniform
from loanlake.functions.exact import percentage
from loanlake.models.binning import ATTRIBUTES, Bins, fit_bins, with_bins
from loanlake.models.linear import sum_over_batches
from loanlake.operators.cleaning import outcomes
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import store
from loanlake.schema import SEGMENT_KEYS

_MOST_BANDS = 20
_HOLDOUT_SHARE = 1 / 3

# The candidates a loan matches are stored as a bitmask array, using this many bits per long.
_MASK_BITS = 63

# Z-score thresholds for excess defaults: to select a rule, to add a condition (measured within
# the parent rule), and to confirm a rule on the holdout set.
_SIGNIFICANT = 3.0
_WORTH_A_CONDITION = 2.0
_CONFIRMED = 1.645


class Tally(NamedTuple):
    """Loan and default counts, with the mean and variance of defaults at segment baseline rates."""

    loans: float
    defaults: float
    expected: float
    variance: float

    @property
    def excess(self) -> float:
        """Z-score of actual versus expected defaults."""
        return (self.defaults - self.expected) / math.sqrt(self.variance)

    def lead_over(self, other: "Tally") -> float:
        """Return the z-score of this group's excess log-odds minus that of ``other``."""
        own_excess, other_excess = (
            (s.defaults - s.expected) / s.variance for s in (self, other)
        )
        return (own_excess - other_excess) / math.sqrt(
            1 / self.variance + 1 / other.variance
        )


@dataclass(frozen=True, order=True)
class Condition:
    """An inclusive bin range for one attribute. ``text`` is the equivalent SQL predicate."""

    attribute: str
    first_bin: int
    last_bin: int
    text: str


Rule = tuple[Condition, ...]


def discover_risk_segments(
    loans: DataFrame,
    most_conditions: int = 3,
    fewest_loans: int = 20,
    largest_share: float = 0.15,
    seed: int = 0,
) -> DataFrame:
    """Return rules, strongest first, comparing actual and expected defaults overall and on holdout.

    A rule is included only if it covers at most ``largest_share`` of the loans and is significant
    among those not covered by earlier rules. Its text is a SQL predicate on the loans.
    """
    portfolio = store(outcomes(loans, "risk_bucket", *ATTRIBUTES)).frame.withColumn(
        "is_held_out", deterministic_uniform("loan_id", seed=seed) < _HOLDOUT_SHARE
    )
    in_training = ~F.col("is_held_out")
    bins = fit_bins(portfolio.where(in_training), _MOST_BANDS)
    loan_stats = with_bins(_with_tallies(portfolio, portfolio.where(in_training)), bins)
    binned = store(loan_stats.drop("loan_id", "risk_bucket", *ATTRIBUTES)).frame

    candidates = _candidate_rules(
        binned.where(in_training), bins, most_conditions, fewest_loans, largest_share
    )
    overlaps = store(_tally_overlaps(binned, candidates, bins)).frame
    selected = _select_rules_greedily(
        overlaps.where(in_training), len(candidates), fewest_loans
    )
    return _summarize_rules(
        overlaps, {rule_id: candidates[rule_id] for rule_id in selected}
    )


def _with_tallies(portfolio: DataFrame, training: DataFrame) -> DataFrame:
    """Add per-loan ``Tally`` columns, smoothing segment default rates towards the overall rate."""
    segments = store(
        training.groupBy(*SEGMENT_KEYS).agg(
            F.count("*").alias("loans"), F.sum("loan_status").alias("defaults")
        )
    )
    loan_count, default_count = segments.frame.agg(
        F.sum("loans"), F.sum("defaults")
    ).first()
    overall_rate = ((default_count or 0) + 0.5) / ((loan_count or 0) + 1)
    segment_rate = (F.zeroifnull("defaults") + overall_rate) / (
        F.zeroifnull("loans") + 1
    )
    stats = Tally(
        F.lit(1), F.col("loan_status"), segment_rate, segment_rate * (1 - segment_rate)
    )
    joined = lookup_join(portfolio, segments, SEGMENT_KEYS, "left", match_nulls=True)
    return joined.withColumns(stats._asdict())


def _candidate_rules(
    loans: DataFrame,
    bins: dict[str, Bins],
    most_conditions: int,
    fewest_loans: int,
    largest_share: float,
) -> list[Rule]:
    """Beam search for the best rules within the coverage limits, at most one per attribute set."""
    candidates: list[tuple[Rule, Tally]] = []
    beam: list[Rule] = [()]
    while beam and len(beam[0]) < most_conditions:
        refined = [
            (rule, stats)
            for parent, histograms in zip(beam, _histograms(loans, beam, bins))
            for rule, stats in _refine_rule(parent, histograms, bins)
            if stats.loans >= fewest_loans
        ]
        candidates += refined
        beam = _best_rule_per_attribute_set(refined)
    max_loans = largest_share * loans.count()
    return _best_rule_per_attribute_set(
        [pair for pair in candidates if pair[1].loans <= max_loans]
    )


def _best_rule_per_attribute_set(rules: list[tuple[Rule, Tally]]) -> list[Rule]:
    """Return the best rule for each attribute set, in descending z-score order."""
    best: dict[tuple[str, ...], Rule] = {}
    for rule, _ in sorted(rules, key=lambda pair: (-round(pair[1].excess, 6), pair[0])):
        best.setdefault(tuple(condition.attribute for condition in rule), rule)
    return list(best.values())


def _histograms(
    loans: DataFrame, rules: Sequence[Rule], bins: dict[str, Bins]
) -> np.ndarray:
    """Sum the ``Tally`` columns of matching loans by rule, attribute and bin."""
    max_bins = max(len(spec.names) for spec in bins.values())
    shape = len(rules), len(ATTRIBUTES), max_bins, len(Tally._fields)
    ranges = [
        [(ATTRIBUTES.index(c.attribute), c.first_bin, c.last_bin) for c in r]
        for r in rules
    ]

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        sums = np.zeros(shape)
        for conditions, by_attribute in zip(ranges, sums):
            matched = batch
            for attribute, first, last in conditions:
                matched = matched[
                    :, (first <= matched[attribute]) & (matched[attribute] <= last)
                ]
            for bin_ids, by_bin in zip(matched.astype(int), by_attribute):
                by_bin.T[:] = [
                    np.bincount(bin_ids, w, len(by_bin)) for w in matched[shape[1] :]
                ]
        return sums

    columns = (*(f"{name}_bin" for name in ATTRIBUTES), *Tally._fields)
    return sum_over_batches(loans.select(*columns), aggregate_batch, shape)


def _refine_rule(
    parent: Rule, histograms: np.ndarray, bins: dict[str, Bins]
) -> Iterator[tuple[Rule, Tally]]:
    """Yield one-condition extensions of ``parent`` that select a significantly riskier subset."""
    for attribute, histogram in zip(ATTRIBUTES, histograms):
        if any(condition.attribute == attribute for condition in parent):
            continue
        for condition in _candidate_conditions(bins[attribute]):
            matched = Tally(
                *histogram[condition.first_bin : condition.last_bin + 1].sum(axis=0)
            )
            rest = Tally(*histogram.sum(axis=0) - matched)
            if (
                matched.loans
                and rest.loans
                and matched.lead_over(rest) >= _WORTH_A_CONDITION
            ):
                yield tuple(sorted((*parent, condition))), matched


def _candidate_conditions(bins: Bins) -> Iterator[Condition]:
    name = bins.column
    for bin_id, level in enumerate(bins.levels, start=1):
        escaped = level.replace("\\", "\\\\").replace("'", "''")
        yield Condition(name, bin_id, bin_id, f"{name} = '{escaped}'")
    for bin_id, edge in enumerate(bins.edges or [], start=1):
        yield Condition(name, 1, bin_id, f"{name} < {edge:.15g}")
        yield Condition(name, bin_id + 1, len(bins.edges) + 1, f"{name} >= {edge:.15g}")


def _tally_overlaps(
    loans: DataFrame, candidates: Sequence[Rule], bins: dict[str, Bins]
) -> DataFrame:
    """Sum the ``Tally`` columns by holdout flag and ``meets``, a bitmask of matching candidates."""

    def build_bin_mask(rules: Sequence[Rule], attribute: str, bin_id: int) -> int:
        return sum(
            2**bit
            for bit, rule in enumerate(rules)
            if all(
                c.first_bin <= bin_id <= c.last_bin
                for c in rule
                if c.attribute == attribute
            )
        )

    def build_mask_sql(rules: Sequence[Rule], name: str) -> str:
        bin_masks = (
            f"{build_bin_mask(rules, name, i)}L" for i in range(len(bins[name].names))
        )
        return f"get(array({', '.join(bin_masks)}), {name}_bin)"

    chunks = (
        candidates[i : i + _MASK_BITS]
        for i in range(0, len(candidates) + 1, _MASK_BITS)
    )
    masks = (
        F.expr(" & ".join(build_mask_sql(rules, name) for name in bins))
        for rules in chunks
    )
    return loans.groupBy("is_held_out", F.array(*masks).alias("meets")).agg(
        *_tally_sums()
    )


def _matches_candidate(candidate: int | str) -> Column:
    mask = f"meets[int({candidate} DIV {_MASK_BITS})]"
    return F.expr(f"getbit({mask}, {candidate} % {_MASK_BITS}) = 1")


def _select_rules_greedily(
    overlaps: DataFrame, rule_count: int, fewest_loans: int
) -> list[int]:
    """Repeatedly select the candidate with the highest z-score on the loans not yet covered."""
    selected: list[int] = []
    remaining = list(range(rule_count))
    while remaining:
        totals = (
            _explode_by_candidate(overlaps, remaining)
            .groupBy("candidate")
            .agg(*_tally_sums())
        )
        scored = sorted(
            (-round(Tally(*stats).excess, 6), rule_id)
            for rule_id, *stats in totals.where(
                F.col("loans") >= fewest_loans
            ).collect()
        )
        remaining = [
            rule_id for neg_z_score, rule_id in scored if -neg_z_score >= _SIGNIFICANT
        ]
        if remaining:
            selected.append(remaining.pop(0))
            overlaps = overlaps.where(~_matches_candidate(selected[-1]))
    return selected


def _tally_sums() -> list[Column]:
    return [F.sum(field).alias(field) for field in Tally._fields]


def _explode_by_candidate(overlaps: DataFrame, rule_ids: Sequence[int]) -> DataFrame:
    """Explode to one row per matching ``candidate``, with its ``rule_ids`` index as ``place``."""
    exploded = F.posexplode(F.lit(list(rule_ids)).cast("array<int>")).alias(
        "place", "candidate"
    )
    return overlaps.select("*", exploded).where(_matches_candidate("candidate"))


def _summarize_rules(overlaps: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    def sum_stats(predicate: Column) -> Tally:
        return Tally(
            *(F.zeroifnull(F.sum(F.when(predicate, F.col(c)))) for c in Tally._fields)
        )

    overall = sum_stats(F.lit(True))
    holdout = sum_stats(F.col("is_held_out"))
    rule_texts = [
        " AND ".join(condition.text for condition in rule) for rule in rules.values()
    ]
    is_confirmed = holdout.defaults - holdout.expected > _CONFIRMED * F.sqrt(
        holdout.variance
    )
    return (
        _explode_by_candidate(overlaps, list(rules))
        .groupBy("place")
        .agg(
            (F.col("place") + 1).alias("rule_no"),
            F.get(F.lit(rule_texts).cast("array<string>"), "place").alias("rule"),
            overall.loans.alias("loan_count"),
            overall.defaults.alias("default_count"),
            percentage(overall.defaults, overall.loans).alias("default_rate_pct"),
            percentage(overall.expected, overall.loans).alias("segment_rate_pct"),
            F.try_divide(overall.defaults, overall.expected).alias("lift"),
            holdout.loans.alias("holdout_loans"),
            percentage(holdout.defaults, holdout.loans).alias(
                "holdout_default_rate_pct"
            ),
            F.try_divide(holdout.defaults, holdout.expected).alias("holdout_lift"),
            is_confirmed.alias("is_confirmed"),
        )
        .drop("place")
        .orderBy("rule_no")
    )
