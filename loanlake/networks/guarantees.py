"""Analyses of borrowers connected by guarantees. These run on uncleaned loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.loans import is_default
from loanlake.networks.graphs import connected_components, nearest_sources
from loanlake.operators.cleaning import deduplicate_loans
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store


def connected_borrower_groups(loans: DataFrame, guarantors: DataFrame) -> DataFrame:
    """Return each party with its connected group in the guarantee graph and the group's exposure."""
    borrower_loans = _loans_with_borrowers(loans, "loan_amnt")
    edges = store(_guarantee_edges(borrower_loans, guarantors)).frame
    borrower_nodes = borrower_loans.frame.select(
        F.col("borrower_id").alias("node"), "loan_id", "loan_amnt"
    )
    guarantor_nodes = edges.select(F.col("guarantor_id").alias("node"))
    party_totals = (
        borrower_nodes.unionByName(guarantor_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.count("loan_id").alias("loans"), F.sum("loan_amnt").alias("amount"))
    )
    components = connected_components(edges.toDF("a", "b"))
    members = store(
        party_totals.join(components, "node", "left").withColumn(
            "leader", F.coalesce("leader", "node")
        )
    ).frame
    group_totals = members.groupBy("leader").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("loans").alias("group_loans"),
        F.zeroifnull(F.sum("amount")).alias("group_amount"),
    )
    party_ids = members.select(F.col("node").alias("party_id"), "leader")
    return lookup_join(party_ids, group_totals, ["leader"]).drop("leader")


def default_contagion_distance(loans: DataFrame, guarantors: DataFrame) -> DataFrame:
    """Return each party exposed to a defaulted borrower through guarantees, with its distance."""
    borrower_loans = _loans_with_borrowers(loans, "loan_status")
    defaulted_borrowers = store(
        borrower_loans.frame.where(is_default())
        .select("borrower_id")
        .distinct()
        .toDF("node")
    )
    distances = nearest_sources(
        _guarantee_edges(borrower_loans, guarantors).toDF("via", "node"),
        defaulted_borrowers,
    )
    return distances.toDF("party_id", "distance", "source_id")


def _loans_with_borrowers(loans: DataFrame, column: str) -> Stored:
    return store(
        deduplicate_loans(
            loans.where(F.isnotnull("borrower_id")), "borrower_id", column
        )
    )


def _guarantee_edges(borrower_loans: Stored, guarantors: DataFrame) -> DataFrame:
    """Return a borrower-guarantor edge for every guarantee whose loan and parties are known."""
    valid_guarantees = guarantors.where(F.isnotnull("guarantor_id")).select(
        "loan_id", "guarantor_id"
    )
    return lookup_join(valid_guarantees, borrower_loans, ["loan_id"]).select(
        "borrower_id", "guarantor_id"
    )
