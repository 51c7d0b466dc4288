"""Loan-portfolio data lake and risk analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from loanlake.operators.cleaning import clean_loans
from loanlake.operators.summary import gold_summary
from loanlake.operators.totals import summarize_book
from loanlake.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules", "clean_loans", "gold_summary", "summarize_book"]

# Pickle helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
