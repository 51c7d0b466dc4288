from datetime import date

import pytest

from loanlake.plans.star import ReferentialIntegrityError, ReportingStarSchema
from loanlake.schema import ORIGINATORS_SCHEMA
from tests.books import frame, loan, loans_frame
from tests.compare import assert_same_rows

ORIGINATORS = [(1, None, "North", "branch"), (2, 1, "Idle", "online")]
FIRST_BATCH = [
    loan(1),
    loan(1),
    loan(2, loan_grade=None, loan_intent="A", originator_id=None),
]
SECOND_BATCH = [
    loan(
        3,
        loan_intent=None,
        originator_id=9,
        issue_date=date(2022, 1, 12),
        loan_int_rate=None,
    ),
    loan(4, issue_date=None, loan_int_rate=14.0),
    loan(5, person_age=7, loan_grade="G"),
]


def load(star, loans, originators=ORIGINATORS):
    spark = star.spark
    return star.load(
        loans_frame(spark, loans), frame(spark, originators, ORIGINATORS_SCHEMA)
    )


def test_subsequent_loads_add_dimension_members_and_preserve_keys(spark, tmp_path):
    def snapshot_tables() -> dict[str, set]:
        return {
            name: set(table.frame.collect()) for name, table in star.tables().items()
        }

    star = ReportingStarSchema(spark, str(tmp_path))
    load(star, FIRST_BATCH)
    first_snapshot = snapshot_tables()
    row_counts = load(star, FIRST_BATCH + SECOND_BATCH)
    assert row_counts == {"loan_facts": 4, "segments": 3, "originators": 4, "dates": 4}
    second_snapshot = snapshot_tables()
    assert all(first_snapshot[name] <= second_snapshot[name] for name in first_snapshot)
    columns = ("loan_id", "date_key", "originator_name", "loan_int_rate", "source_rows")
    assert_same_rows(
        star.read().select(*columns),
        [
            (1, 20220110, "North", 10.0, 2),
            (2, 20220110, None, 10.0, 1),
            (3, 20220112, None, 11.0, 1),
            (4, 0, "North", 14.0, 1),
        ],
    )
    load(star, FIRST_BATCH + SECOND_BATCH)
    assert snapshot_tables() == second_snapshot


def test_fact_matching_duplicate_dimension_rows_blocks_publish(spark, tmp_path):
    star = ReportingStarSchema(spark, str(tmp_path))
    load(star, FIRST_BATCH)
    with pytest.raises(ReferentialIntegrityError, match="originators"):
        load(
            star,
            FIRST_BATCH + SECOND_BATCH,
            [*ORIGINATORS, (1, None, "Listed twice", None)],
        )
    assert star.read().count() == 2
