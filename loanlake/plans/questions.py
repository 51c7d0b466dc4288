"""Recurring business queries over a lake's persisted processed and gold layers."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.analytics import portfolio
from loanlake.operators.summary import gold_columns, top_segments
from loanlake.plans.lake import Lake


class Question(NamedTuple):
    """A business query, defined by its source layer, transformation and sort columns."""

    layer: str
    answer: Callable[[DataFrame], DataFrame]
    order: Sequence[str]


QUESTIONS = {
    "default_rate_by_grade": Question(
        "gold", partial(portfolio.default_rate_by, key="loan_grade"), ["risk_rank"]
    ),
    "default_rate_by_purpose": Question(
        "gold", partial(portfolio.default_rate_by, key="loan_intent"), ["risk_rank"]
    ),
    "interest_by_segment": Question(
        "processed", portfolio.interest_by_segment, ["loan_grade", "risk_bucket"]
    ),
    "exposure_concentration": Question(
        "gold", portfolio.exposure_concentration, ["exposure_rank"]
    ),
    "income_vs_risk": Question("processed", portfolio.income_vs_risk, ["income_band"]),
    "watchlist": Question("gold", portfolio.watchlist, ["exposure_rank"]),
    "top_segments": Question(
        "gold", lambda gold: top_segments(gold_columns(gold)), ["segment_rank"]
    ),
}

_RANK_COLUMN_RENAMES = dict.fromkeys(
    ("risk_rank", "exposure_rank", "segment_rank"), "answer_rank"
)

_ANSWERS_SCHEMA = """
    question string, answer_rank int, loan_grade string, risk_bucket string, loan_intent string,
    income_band int, total_loans bigint, paid_loans bigint, defaulted_loans bigint,
    default_rate_pct double, avg_loan_amount double, total_loan_amount bigint,
    avg_interest_rate double, min_interest_rate double, max_interest_rate double,
    avg_person_income double, avg_loan_percent_income double, high_default_flag boolean,
    share_pct double, running_share_pct double"""


def answer_questions(
    lake: Lake, names: Sequence[str] = tuple(QUESTIONS)
) -> dict[str, DataFrame]:
    """Return the sorted result of each named query. Fails if a required layer is incomplete."""
    if not names or set(names) - QUESTIONS.keys():
        raise ValueError(f"choose questions among {', '.join(QUESTIONS)}")
    selected = {name: QUESTIONS[name] for name in names}
    layers = {layer: lake.read(layer) for layer in {q.layer for q in selected.values()}}
    return {
        name: q.answer(layers[q.layer]).orderBy(*q.order)
        for name, q in selected.items()
    }


def union_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Union query results, tagging each row with its ``question``. Missing columns are null."""
    tagged_dfs = [
        df.withColumnsRenamed(_RANK_COLUMN_RENAMES).withColumn("question", F.lit(name))
        for name, df in answers.items()
    ]
    empty_df = tagged_dfs[0].sparkSession.createDataFrame([], _ANSWERS_SCHEMA).limit(0)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs, empty_df
    )
