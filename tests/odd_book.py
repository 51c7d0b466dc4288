"""Synthetic input tables with deliberately malformed text, skewed keys and other edge cases.

Values are sampled from small pools, so ties and boundary values are common. One borrower, one
originator, one loan's updates, one guarantor and one file each hold about a third of their table.
"""

from datetime import date, datetime, timedelta
from random import Random

from loanlake.schema import GRADES, PURPOSES, RECORD_SCHEMA

_LOAN_COUNT = 400

_COLUMN_VALUES = {
    "person_age": [*range(19, 60, 2), 18, 100, 17, 101, None, -1],
    "person_income": [
        20_000,
        40_000,
        50_000,
        59_999,
        60_000,
        100_000,
        2**31 - 1,
        0,
        -1,
        None,
    ],
    "person_emp_length": [
        *map(float, range(12)),
        None,
        None,
        -1.0,
        60.0,
        60.5,
        float("nan"),
    ],
    "loan_intent": [
        *PURPOSES,
        *["MEDICAL"] * 12,
        None,
        " PERSONAL",
        "Éducation",
        'a,"b"\\',
        "x-y",
    ],
    "loan_grade": [*GRADES, *"BBBBBBBBBBBBDD", None, "a", "B ", "07", "A/%+é"],
    "loan_amnt": [
        500,
        1_000,
        5_000,
        5_000,
        10_000,
        10_500,
        20_000,
        2**31 - 1,
        0,
        -2_500,
        None,
    ],
    "loan_int_rate": [
        9.0,
        9.99,
        10.0,
        10.005,
        10.01,
        10.3,
        11.2,
        15.0,
        0.11,
        99.99,
        None,
        None,
    ],
    "loan_status": [0, 0, 0, 0, 0, 1, 1, 1, 2, None],
    "loan_percent_income": [
        0.01,
        0.09,
        0.1,
        0.11,
        0.12345,
        0.19,
        0.2,
        0.21,
        0.4,
        18.0,
        None,
    ],
    "housing": ["TENANT", "OWNER", "it's a boat", None],
    "loan_note": [None, None, None, 'said "no", twice', " padded ", "収入"],
}

_EDGE_CASE_NUMERIC_STRINGS = [
    "N/A",
    " 34 ",
    "+41",
    "27.0",
    "52,000",
    "11.5%",
    "2e-1",
    "99999999999",
    ".5",
    "  ",
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the rows of all five input tables, keyed by table name."""
    rng = Random(seed)
    loans = [_make_loan(rng, loan_id) for loan_id in range(_LOAN_COUNT)]
    updates = [_make_update(rng, update_id) for update_id in range(300)]
    return {
        "loans": _add_duplicates(rng, loans),
        "loan_updates": _add_duplicates(rng, updates),
        "loan_csv_lines": _lines(rng),
        "loan_guarantors": _add_duplicates(
            rng, [_make_guarantee(rng) for _ in range(300)]
        ),
        "originators": _make_originators(rng),
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    with_duplicates = rows + rng.choices(rows, k=30) + [rows[1]] * 60
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_skewed_key(rng: Random, hot: int, among: int) -> int | None:
    return rng.choices([hot, rng.randrange(among), None], [33, 64, 3])[0]


def _make_loan(rng: Random, loan_id: int) -> dict:
    issue_date = date(2021, 1, 1) + timedelta(
        rng.randrange(36) * 30 + rng.choice([0, 1, 3, 4])
    )
    reported_at = datetime(2021, 3, 14, 2, 30) + timedelta(days=30 * rng.randrange(36))
    lag = timedelta(
        days=rng.choice([-1, 0, 7, 7, 40]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "loan_id": loan_id,
        "borrower_id": _make_skewed_key(rng, hot=7, among=200),
        "originator_id": _make_skewed_key(rng, hot=3, among=45),
        "issue_date": rng.choices([issue_date, None], [30, 1])[0],
        "reported_at": rng.choices([reported_at, None], [20, 1])[0],
        "received_at": reported_at + lag,
    } | {name: rng.choice(values) for name, values in _COLUMN_VALUES.items()}


def _make_update(rng: Random, update_id: int) -> dict:
    record = _make_loan(
        rng,
        _make_skewed_key(rng, hot=5, among=_LOAN_COUNT // 4)
        or _LOAN_COUNT + update_id % 4,
    )
    if rng.random() < 0.5:
        record |= {"loan_grade": "B", "loan_status": 1, "loan_int_rate": None}
    return record | {
        "update_id": update_id,
        "change_type": rng.choices(["upsert", "delete", "DELETE"], [17, 2, 1])[0],
        "reported_at": record["reported_at"] or record["received_at"],
    }


def _make_guarantee(rng: Random) -> tuple:
    return (
        _make_skewed_key(rng, hot=9, among=_LOAN_COUNT + 20) or 0,
        _make_skewed_key(rng, 999, 230),
        None,
    )


def _make_originators(rng: Random) -> list[tuple]:
    cycle = {0: 1, 1: 2, 2: 0}
    self_loop = {3: 3}
    orphan = {4: 777}
    chain = {node_id: node_id - 1 for node_id in range(6, 18)}
    parents = cycle | self_loop | orphan | {5: None} | chain
    parents |= {node_id: rng.randrange(node_id) for node_id in range(18, 40)}
    return [
        (n, parent, rng.choice(["Ost", None]), "broker")
        for n, parent in parents.items()
    ]


def _lines(rng: Random) -> list[tuple]:
    columns = RECORD_SCHEMA.names
    base_lines = _make_csv_lines(rng, columns, 150)
    contents = {
        "a.csv": base_lines,
        "b again.csv": base_lines,
        "c+swapped%20.csv": [
            base_lines[0],
            base_lines[2],
            base_lines[1],
            *base_lines[3:],
        ],
        "d=[1]{2}*?.csv": _make_csv_lines(
            rng, [name.upper() for name in reversed(columns)], 40
        ),
        "e_größe.csv": _make_csv_lines(
            rng, [*columns[1:6], "Zweigstelle.GRÖSSE", "loan_grade", ""], 40
        ),
        "_header only.csv": base_lines[:1],
        "g_blank header.csv": ["", *base_lines[:3]],
        "h_gaps.csv": base_lines,
    }
    return [
        (file_name, 5 + 3 * line_no if "gaps" in file_name else line_no, text)
        for file_name, lines in contents.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_csv_lines(rng: Random, columns: list[str], num_records: int) -> list[str]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("nan", "NaN")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_line() -> str:
        record = _make_loan(rng, rng.randrange(10**10))
        if rng.random() < 0.3:
            record[rng.choice(list(record))] = rng.choice(_EDGE_CASE_NUMERIC_STRINGS)
        text = ",".join(format_field(record.get(name.lower(), "x")) for name in columns)
        malformed = [
            text + ",extra",
            text + ',"open, to the end',
            text[: len(text) // 2],
            "",
            " ",
        ]
        return rng.choice([*malformed, header]) if rng.random() < 0.15 else text

    header = ",".join(map(format_field, columns))
    return [header, *(make_line() for _ in range(num_records))]
