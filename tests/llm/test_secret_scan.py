from hashlib import sha256
from random import Random

from loanlake.llm import queries
from loanlake.llm.secret_scan import scan_secrets
from tests.llm.brute_force import base_secrets
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
)
from tests.sessions import LARGE_INPUT_CONF, configured, get_physical_plan

# All credentials in this file are fake and for testing only.
HIGH_ENTROPY_TOKEN = "q7Lm2Xv9Kd4Rt8Wz1Np5"
TEXT_FRAGMENTS = ["token", "API_key", "paſſword", "=", ": ", " ", '"', "\n", "😀"]
TEXT_FRAGMENTS += ["AKIA", "AB12CD34", "0a1b2c3d4e5f"]


def format_findings(findings) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)


def test_query_matches_python_regex_reference(spark, small_dir, tmp_path):
    rng = Random(0)
    texts = read_column_by_doc_id(small_dir) | {
        -n: "".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in range(1, 400)
    }
    documents(spark, texts | {-400: None}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.secret_spans(spark, str(tmp_path))
    rows = result_df.collect()
    assert len(rows) == len(texts) + 1 and "Python" not in get_physical_plan(result_df)
    for row in rows:
        expected = base_secrets(texts.get(row.doc_id))
        kinds = [kind for kind, _, _ in expected]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == sha256(format_findings(expected).encode()).hexdigest()
        assert ",".join(
            s for s in row.spans.split(",") if "live" not in s
        ) == format_findings(expected)
    for count_col in ("n_assign", "n_access", "n_hex", "n_live"):
        assert any(row[count_col] for row in rows)


def test_assignment_span_includes_keyword_but_only_value_is_classified_and_redacted(
    spark, tmp_path
):
    value = "0a1b2c3d4e5f" * 2
    docs = documents(spark, {1: f'😀 Api_Key = "{value}" password=short'})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.secret_spans(spark, str(tmp_path)).first()
    assert row[1:5] == (1, 0, 1, sha256(b"assign:2:37,hex:13:37").hexdigest())
    assert row.spans == "assign:2:37,hex:13:37,live:13:37"

    scanned = scan_secrets(docs).first()
    digest = sha256(value.encode()).hexdigest()
    assert [(s.value_start, s.secret_hash) for s in scanned.secrets] == [
        (13, digest)
    ] * 2
    assert scanned.redacted_text == '😀 Api_Key = "[SECRET]" password=short'


def test_repository_and_owner_counts_distinguish_examples_from_live_credentials(spark):
    rows = [
        (n, f"token = copied{HIGH_ENTROPY_TOKEN}", "en", f"owner{n % 3}")
        for n in range(5)
    ]
    rows += [
        (n, f"token = private{HIGH_ENTROPY_TOKEN}", "en", None) for n in range(10, 40)
    ]
    rows += [
        (n, f"token = few{HIGH_ENTROPY_TOKEN}", "en", f"owner{n}")
        for n in (50, 50, 51, 52, 53)
    ]
    rows += [(60, "password: hunter2"), (61, "api_key = your_key_1234567890")]
    with configured(spark, LARGE_INPUT_CONF):
        scanned = scan_secrets(documents(spark, rows)).collect()
    findings_by_id = {
        row.doc_id: [(s.verdict, s.n_repositories, s.n_owners) for s in row.secrets]
        for row in scanned
    }
    assert findings_by_id[0] == [("example", 5, 3)]
    assert findings_by_id[10] == [("live", 30, 1)]
    assert findings_by_id[50] == [("live", 4, 4)]
    assert findings_by_id[60] == findings_by_id[61] == [("weak", 1, 1)]


def test_additional_secret_kinds_are_redacted_only_when_live(spark):
    cases = {
        "vendor": ("", f"ghp_{HIGH_ENTROPY_TOKEN}", " "),
        "web_token": ("", f"eyJhbGc.eyJzdWI.{HIGH_ENTROPY_TOKEN}", " "),
        "bearer": ("Bearer ", f"b{HIGH_ENTROPY_TOKEN}", "\n"),
        "url_password": (
            "postgres://app:",
            f"é{HIGH_ENTROPY_TOKEN}",
            "@db.example.com",
        ),
        "private_key": (
            "-----BEGIN PRIVATE KEY-----\n",
            f"{HIGH_ENTROPY_TOKEN}\n" * 4,
            "-----END",
        ),
    }
    rows = [(n, "größe " + "".join(parts)) for n, parts in enumerate(cases.values())]
    rows += [
        (n, f"Bearer manual{HIGH_ENTROPY_TOKEN}", "en", f"owner{n}")
        for n in range(10, 15)
    ]
    rows_by_id = {
        row.doc_id: row for row in scan_secrets(documents(spark, rows)).collect()
    }
    for n, (kind, (prefix, value, suffix)) in enumerate(cases.items()):
        (secret,) = rows_by_id[n].secrets
        assert (secret.kind, rows_by_id[n].text[secret.start : secret.end]) == (
            kind,
            value,
        )
        assert rows_by_id[n].redacted_text == f"größe {prefix}[SECRET]{suffix}"
    assert (rows_by_id[10].secrets, rows_by_id[10].redacted_text) == (
        [],
        rows_by_id[10].text,
    )


def test_each_secret_is_redacted_once_with_thousands_of_overlapping_findings(spark):
    text = "".join(f"😀 secret={n:032x};" for n in range(5000))
    row = scan_secrets(documents(spark, {1: text})).first()
    assert [(s.kind, s.start, s.end) for s in row.secrets] == base_secrets(text)
    assert row.redacted_text == "😀 secret=[SECRET];" * 5000


def test_redacts_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (doc_id, f"{prefix}token={HIGH_ENTROPY_TOKEN}")
        for doc_id in (None, 1)
        for prefix in ("", "a ", "a ")
    ]
    for row in scan_secrets(documents(spark, rows)).collect():
        assert row.redacted_text == row.text.replace(HIGH_ENTROPY_TOKEN, "[SECRET]")


def test_handles_edge_case_rows(spark):
    rows = check_edge_case_results(scan_secrets(edge_case_documents(spark)))
    assert all(
        (r.secrets, r.redacted_text) == ([], r.text)
        for group in rows.values()
        for r in group
    )
    assert scan_secrets(documents(spark, {})).collect() == []
