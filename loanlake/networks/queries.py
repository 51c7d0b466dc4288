"""The network analyses as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.networks import guarantees, ownership
from loanlake.operators.cleaning import kept_rows
from loanlake.sources.tables import read_guarantors, read_loans, read_originators


def connected_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of borrowers connected by guarantees, with their combined exposure."""
    loans = read_loans(spark, data_dir)
    guarantors = read_guarantors(spark, data_dir)
    return guarantees.connected_borrower_groups(loans, guarantors)


def default_contagion_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party exposed to a defaulted borrower through guarantees, with its distance."""
    loans = read_loans(spark, data_dir)
    guarantors = read_guarantors(spark, data_dir)
    return guarantees.default_contagion_distance(loans, guarantors)


def originator_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loan count, exposure and default rate over the originator ownership hierarchy."""
    loans = kept_rows(read_loans(spark, data_dir))
    return ownership.originator_tree_rollup(loans, read_originators(spark, data_dir))
