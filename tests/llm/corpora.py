"""Small test corpora. All words and credentials are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.books import frame

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = (
    "ba",
    "de",
    "ki",
    "lo",
    "mu",
    "na",
    "pre",
    "qui",
    "ros",
    "sta",
    "tem",
    "vul",
    "wix",
)

# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "runs",
        "lines",
        "counts",
        "length",
        "entropies",
        "version",
        "start",
        "end",
    ),
    *(
        "cell",
        "draw",
        "rank",
        "slice",
        "total",
        "count",
        "owner",
        "kind",
        "col",
        "_salt",
        "a.b",
    ),
)


def generate_prose(
    seed: object, num_words: int = 80, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate ten-word sentences of synthetic text, distinct for each seed."""
    rng = Random(str(seed))
    syllable_pool = list(syllables)
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    """Build one row matching the ``DOCUMENTS`` schema."""
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of up to 3 partitions from texts by id or :func:`document` arguments."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return frame(spark, [document(*row) for row in rows], DOCUMENTS).coalesce(3)


EDGE_CASE_ROWS = [
    (1, generate_prose("repeated")),
    (1, generate_prose("repeated")),
    (2, generate_prose("repeated"), "de", None),
    (3, None, None, None),
    (4, ""),
    (5, " \t\n\n"),
    (6, generate_prose("long", 150_000), None),
    (7, generate_prose("first of one id")),
    (7, generate_prose("second of one id")),
    (8, "größe 語 😀 \0 İ"),
    (None, generate_prose("repeated")),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with a map and ``CONFLICTING_COLUMN_NAMES``."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        extra_columns | {"tags": F.expr("map('a', 1)")}
    )


def check_edge_case_results(result: DataFrame) -> dict[int | None, list[Row]]:
    """Assert that all edge-case rows and columns are preserved, then return the rows by id."""
    rows = result.collect()
    assert sorted(repr(row[:5]) for row in rows) == sorted(
        repr(document(*r)) for r in EDGE_CASE_ROWS
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(row.tags == {"a": 1} for row in rows)
    return {
        row.doc_id: [other for other in rows if other.doc_id == row.doc_id]
        for row in rows
    }


def read_column_by_doc_id(
    data_dir: str, column: str = "text", table: str = "documents"
) -> dict:
    """Read one column of a table in ``data_dir`` into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))
