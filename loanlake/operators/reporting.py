"""Sort keys, bands and labels added to the gold table for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.bands import band_label, band_number, position_in
from loanlake.operators.summary import gold_columns
from loanlake.schema import GRADES, RISK_BUCKETS

RATE_EDGES = (10, 15, 20)
COUNT_EDGES = (10, 100, 500, 1000)
AMOUNT_EDGES = (10_000, 15_000, 20_000)

# Display labels for the standard purpose codes that concatenate two words.
_TWO_WORD_PURPOSES = {
    "DEBTCONSOLIDATION": "Debt consolidation",
    "HOMEIMPROVEMENT": "Home improvement",
}


def grade_sort_key(gold: DataFrame) -> DataFrame:
    """Add ``grade_sort``: 1 to 7 for A to G, and 8 for anything else."""
    position = position_in(F.col("loan_grade"), GRADES)
    return gold.withColumn("grade_sort", F.coalesce(position, F.lit(len(GRADES) + 1)))


def risk_sort_key(gold: DataFrame) -> DataFrame:
    """Add ``risk_sort``: 1, 2 and 3 for low, medium and high."""
    return gold.withColumn("risk_sort", position_in(F.col("risk_bucket"), RISK_BUCKETS))


def interest_rate_band(
    gold: DataFrame, edges: Sequence[float] = RATE_EDGES
) -> DataFrame:
    """Add ``rate_band_sort`` and ``rate_band``, from the average interest rate."""
    return _with_band(gold, "rate_band", "avg_interest_rate", edges, unit="%")


def loan_count_band(gold: DataFrame, edges: Sequence[float] = COUNT_EDGES) -> DataFrame:
    """Add ``count_band_sort`` and ``count_band``, from the number of loans."""
    return _with_band(gold, "count_band", "total_loans", edges)


def loan_amount_band(
    gold: DataFrame,
    edges: Sequence[float] = AMOUNT_EDGES,
    column: str = "avg_loan_amount",
) -> DataFrame:
    """Add ``amount_band_sort`` and ``amount_band``, from the average or the total principal."""
    return _with_band(gold, "amount_band", column, edges)


def report_labels(gold: DataFrame) -> DataFrame:
    """Add ``purpose_label`` and ``risk_label``, such as "Debt consolidation" and "Low risk"."""
    normalized_intent = F.lower(F.trim(F.regexp_replace("loan_intent", r"[\s_]+", " ")))
    purpose = F.when(
        normalized_intent.isNull() | (normalized_intent == ""), "Not stated"
    )
    for code, label in _TWO_WORD_PURPOSES.items():
        purpose = purpose.when(normalized_intent == code.lower(), label)
    capitalized = F.concat(
        F.upper(F.substring(normalized_intent, 1, 1)),
        F.substr(normalized_intent, F.lit(2)),
    )
    return gold.withColumns(
        {
            "purpose_label": purpose.otherwise(capitalized),
            "risk_label": F.concat(F.initcap("risk_bucket"), F.lit(" risk")),
        }
    )


def build_report_table(
    gold: DataFrame,
    rate_edges: Sequence[float] = RATE_EDGES,
    count_edges: Sequence[float] = COUNT_EDGES,
    amount_edges: Sequence[float] = AMOUNT_EDGES,
) -> DataFrame:
    """Add all sort keys, bands and labels to the gold table, leaving its values unchanged."""
    return (
        gold.transform(gold_columns)
        .transform(grade_sort_key)
        .transform(risk_sort_key)
        .transform(interest_rate_band, rate_edges)
        .transform(loan_count_band, count_edges)
        .transform(loan_amount_band, amount_edges)
        .transform(report_labels)
    )


def _with_band(
    gold: DataFrame, band_name: str, column: str, edges: Sequence[float], unit: str = ""
) -> DataFrame:
    band_index = band_number(F.col(column), edges)
    return gold.withColumns(
        {
            f"{band_name}_sort": band_index,
            band_name: band_label(band_index, edges, unit),
        }
    )
