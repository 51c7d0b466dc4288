"""Loan attributes as a few bins each, which makes models readable and robust to outliers."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.bands import band_names

NUMERIC_ATTRIBUTES = (
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
)
TEXT_ATTRIBUTES = ("loan_grade", "loan_intent", "housing")
ATTRIBUTES = (*NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES)

MIN_LEVEL_SHARE = 0.0005


@dataclass(frozen=True)
class Bins:
    """Bands of a number or the supported values of a text. Bin 0 takes null and all other text."""

    column: str
    edges: Sequence[float] | None = None
    levels: Sequence[str] = ()

    def number(self) -> Column:
        """The bin of each row."""
        if self.edges is None:
            place = F.array_position(F.lit(list(self.levels)), F.col(self.column))
            return F.zeroifnull(place).cast("int")
        # Inside a lambda the search is interpreted. As generated code, the searches of all
        # attributes would make one method that is too long for the JVM to compile.
        search = _binary_search_sql("x", self.edges, first_bin=1)
        return F.expr(
            f"transform(array(double({self.column})), x -> nvl2(x, {search}, 0))[0]"
        )

    @property
    def names(self) -> list[str]:
        """A readable name for each bin."""
        if self.edges is not None:
            return ["not stated", *(name.lower() for name in band_names(self.edges))]
        return ["not stated or unusual", *self.levels]


def fit_bins(
    loans: DataFrame, most_bands: int, least_share: float = MIN_LEVEL_SHARE
) -> dict[str, Bins]:
    """Bands of about equal size for each number, and a bin for each text value with support.

    Args:
        least_share: The share of the loans with any value that a text value needs.
    """
    histograms = _coarse_histograms(loans)
    bins = {
        name: Bins(name, _equal_frequency_edges(found, most_bands))
        for name, found in histograms.items()
    }

    values = loans.unpivot([], TEXT_ATTRIBUTES, "name", "level").dropna()
    counts = values.groupBy("name", "level").count()
    needed = counts.groupBy("name").agg((F.sum("count") * least_share).alias("needed"))
    supported = (
        counts.join(F.broadcast(needed), "name").where("count >= needed").collect()
    )
    for name in TEXT_ATTRIBUTES:
        bins[name] = Bins(
            name, levels=sorted(row.level for row in supported if row.name == name)
        )
    return bins


def with_bins(loans: DataFrame, bins: dict[str, Bins]) -> DataFrame:
    """Add ``<attribute>_bin`` for every attribute."""
    return loans.withColumns(
        {f"{name}_bin": each.number() for name, each in bins.items()}
    )


def _binary_search_sql(value: str, edges: Sequence[float], first_bin: int) -> str:
    if not edges:
        return str(first_bin)
    middle = len(edges) // 2
    below = _binary_search_sql(value, edges[:middle], first_bin)
    above = _binary_search_sql(value, edges[middle + 1 :], first_bin + middle + 1)
    return f"if({value} < {edges[middle]!r}D, {below}, {above})"


def _coarse_histograms(loans: DataFrame) -> dict[str, Counter]:
    """How often each numeric attribute takes each value, rounded to two significant digits.

    Only a few thousand such values exist. Unlike a quantile sketch, exact counts of them give the
    same edges under any partitioning, and the edges are round numbers. Values beyond 1e12, and
    NaN, count as that, and so towards the end bins in which they fall.
    """
    cells = (
        loans.unpivot([], NUMERIC_ATTRIBUTES, "name", "value")
        .dropna()
        .withColumn("value", F.expr("greatest(least(value, 1e12), -1e12)"))
        .selectExpr("*", "greatest(floor(log10(abs(value))) - 1, -6) AS exponent")
        .groupBy("name", F.expr("int(rint(value / power(10, exponent)))"), "exponent")
        .count()
    )
    histograms: dict[str, Counter] = {name: Counter() for name in NUMERIC_ATTRIBUTES}
    for name, digits, exponent, count in cells.collect():
        histograms[name][float(f"{digits}e{exponent}")] += count
    return histograms


def _equal_frequency_edges(histogram: Counter, most_bins: int) -> list[float]:
    """The values at which the running count passes each further equal share of the total."""
    if not histogram:
        return []
    values = np.array(sorted(histogram))
    running = np.cumsum([histogram[value] for value in values])
    shares = running[-1] * np.arange(1, most_bins) / most_bins
    return np.unique(values[np.searchsorted(running, shares, side="right")]).tolist()
