"""Detect credentials and distinguish live ones from copied examples, using only Spark expressions.

Regular expressions find candidates. Each candidate value is hashed, and the distinct repositories
and owners per hash are counted across the corpus. A value shared by many owners is treated as a
documentation example. A rare value that looks random is probably a real credential.

Raw values never leave their row: only their SHA-256 hashes are stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm import spans
from loanlake.llm.corpus import (
    join_on_document_key,
    document_key,
    pack_columns,
    unpack_columns,
)
from loanlake.llm.expressions import bind, running_sums
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import store, stored_result

LIVE, EXAMPLE, WEAK = "live", "example", "weak"


@dataclass(frozen=True)
class Detector:
    """A pattern for one kind of candidate secret. Matches are leftmost and non-overlapping.

    Attributes:
        kind: The label for this detector's findings.
        pattern: A Java regular expression.
        group: The capture group containing the value. It must end where the match ends.
        min_length: Matches with a shorter value are dropped.
        is_base: If true, report candidates regardless of verdict; otherwise only live ones.
        spans_match: If true, a finding spans the whole match; otherwise only its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    is_base: bool = False
    spans_match: bool = False


# Publicly documented formats for assignments, cloud and vendor keys, JWTs, URLs and PEM blocks.
DETECTORS = (
    Detector(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        is_base=True,
        spans_match=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", is_base=True),
    Detector("hex", "[0-9a-f]{24,}", is_base=True),
    Detector(
        "vendor",
        r"(?=[gxsrA])(?<!\w)(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]{16,}"),
    Detector("bearer", r"Bearer\x20++([\w.~+/=-]{20,})", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6),
    Detector("private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]{64,})", group=1),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|00000000|12345678|[$<{]"
)


@dataclass(frozen=True)
class SecretRules:
    """Rules for detecting candidates and classifying them as examples or live credentials.

    Attributes:
        detectors: The detectors to run. Findings with the same start are listed in this order.
        example_owners: Minimum distinct owners for a value to count as an example.
        example_repositories: Minimum distinct repositories, also required for an example.
        live_length: Minimum length of a live value, which must contain both digits and letters.
        live_variety: Minimum number of distinct characters in a live value.
    """

    detectors: Sequence[Detector] = DETECTORS
    example_owners: int = 3
    example_repositories: int = 5
    live_length: int = 10
    live_variety: int = 8


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    rules: SecretRules = SecretRules(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add each document's ``secrets`` and a ``redacted_text`` with the secret values masked.

    ``secrets`` is sorted by start offset. Each entry has ``kind``; ``start`` and ``end`` as 0-based
    code point offsets; ``secret_hash``; ``n_repositories`` and ``n_owners``; ``is_base``; and a
    ``verdict``: ``example`` if widely copied, else ``live`` if it looks random, else ``weak``.
    An assignment's span starts at its keyword. Only the value, from ``value_start`` to ``end``, is
    hashed, classified and masked.

    Null text has no secrets and stays null. A null owner or repository counts as one distinct
    value, and duplicate rows do not affect the counts.

    Args:
        repository: The column that identifies a document's repository within its owner.
        owner: The column that identifies the document's publisher.
    """
    doc_secrets = _secrets_per_document(docs, repository, owner, rules)
    rows = join_on_document_key(pack_columns(docs, document_key()), doc_secrets)
    empty_secrets = F.array().cast(doc_secrets.frame.schema["secrets"].dataType)
    return unpack_columns(
        rows,
        {
            "secrets": F.coalesce("secrets", empty_secrets),
            "redacted_text": spans.replace_spans(
                F.col("row.text"), F.col("runs"), mask
            ),
        },
    )


def count_secret_ownership(candidates: DataFrame) -> DataFrame:
    """Compute ``n_repositories`` and ``n_owners`` for each ``secret_hash``.

    Aggregates in three stages to avoid a hot key, even when every owner shares the same value.
    """
    return (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


@stored_result
def _secrets_per_document(
    docs: DataFrame, repository: str, owner: str, rules: SecretRules
) -> DataFrame:
    """Return ``secrets`` and merged byte spans (``runs``) per document ``key`` with findings."""
    candidate_arrays = [
        _find_candidates(F.col("text"), i, rules) for i in range(len(rules.detectors))
    ]
    texts = docs.select(
        document_key(),
        "text",
        docs[repository].alias("repository"),
        docs[owner].alias("owner"),
    )
    candidates = store(
        texts.select("*", F.inline(F.concat(*candidate_arrays))).drop("text")
    ).frame
    is_example = (F.col("n_owners") >= rules.example_owners) & (
        F.col("n_repositories") >= rules.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE).when(F.col("looks_live"), LIVE).otherwise(WEAK)
    )
    detail_cols = (
        "kind",
        "end",
        "secret_hash",
        "n_repositories",
        "n_owners",
        "is_base",
        "verdict",
    )
    finding = F.struct("start", "order", *detail_cols, "value_start", "bytes")
    return (
        lookup_join(candidates, count_secret_ownership(candidates), ["secret_hash"])
        .withColumn("verdict", verdict)
        .where(F.col("is_base") | (F.col("verdict") == LIVE))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(finding)).alias("found"))
        .select(
            "key",
            F.transform("found", lambda x: x.dropFields("order", "bytes")).alias(
                "secrets"
            ),
            spans.merged(F.col("found.bytes")).alias("runs"),
        )
    )


def _find_candidates(text: Column, detector_index: int, rules: SecretRules) -> Column:
    """Find one detector's candidates. End offsets are running sums of gap and match lengths."""
    detector = rules.detectors[detector_index]
    pattern = F.lit(detector.pattern)

    def compute_end_offsets(segments: Column) -> Column:
        sums = (
            running_sums(F.transform(segments, length_fn))
            for length_fn in (F.length, F.octet_length)
        )
        return F.zip_with(*sums, lambda char_end, byte_end: F.array(char_end, byte_end))

    def build_candidate(parts: Column, end: Column) -> Column:
        value = parts["value"]
        span_text = parts["match"] if detector.spans_match else value
        return F.struct(
            F.lit(detector_index).alias("order"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.is_base).alias("is_base"),
            (end[0] - F.length(span_text)).alias("start"),
            (end[0] - F.length(value)).alias("value_start"),
            end[0].alias("end"),
            spans.span(end[1] - F.octet_length(value), end[1]).alias("bytes"),
            F.sha2(value, 256).alias("secret_hash"),
            _looks_live(value, rules).alias("looks_live"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        values = F.regexp_extract_all(text, pattern, detector.group)
        segments = F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, match))
        parts = F.arrays_zip(matches.alias("match"), values.alias("value"))
        candidates = F.zip_with(
            parts, bind(segments, compute_end_offsets), build_candidate
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    all_candidates = bind(F.regexp_extract_all(text, pattern, 0), locate_matches)
    return F.filter(
        all_candidates, lambda x: x["end"] - x["value_start"] >= detector.min_length
    )


def _looks_live(value: Column, rules: SecretRules) -> Column:
    return (
        (F.length(value) >= rules.live_length)
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER)
        & (F.size(F.array_distinct(F.split(value, ""))) >= rules.live_variety)
    )
