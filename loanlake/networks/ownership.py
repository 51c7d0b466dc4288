"""Rollups over the originator ownership hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.exact import percentage
from loanlake.networks.graphs import ancestor_lists


def originator_tree_rollup(loans: DataFrame, originators: DataFrame) -> DataFrame:
    """Aggregate the loans of each originator and all of its descendants.

    Loans are pre-aggregated per originator, so only those totals are propagated to ancestors.
    """
    originator_totals = loans.groupBy(F.col("originator_id").alias("node")).agg(
        F.count("*").alias("loans"),
        F.sum("loan_amnt").alias("amount"),
        F.sum("loan_status").alias("defaults"),
        F.count("loan_status").alias("statuses"),
    )
    parents = originators.select("originator_id", "parent_id").toDF("node", "parent")
    node_depth = F.when(F.col("originator_id") == F.col("node"), F.size("ancestors"))
    return (
        ancestor_lists(parents)
        .join(originator_totals, "node", "left")
        .withColumn(
            "originator_id", F.explode(F.array_append("ancestors", F.col("node")))
        )
        .groupBy("originator_id")
        .agg(
            F.max(node_depth).alias("depth"),
            F.count("*").alias("family_size"),
            F.zeroifnull(F.sum("loans")).alias("total_loans"),
            F.zeroifnull(F.sum("amount")).alias("total_loan_amount"),
            percentage(F.sum("defaults"), F.sum("statuses")).alias("default_rate_pct"),
        )
    )
