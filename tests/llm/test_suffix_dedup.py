from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import queries
from loanlake.llm.anchors import Anchoring
from loanlake.llm.run_length_index import RunLengthIndex, suffix_array
from loanlake.llm.suffix_dedup import TaskSizes, remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
    generate_prose,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes), max_size=5
)


def make_overlapping_texts(seed: int) -> dict[int, str]:
    """Build texts from random slices of earlier ones, so duplicates overlap and share anchors."""
    rng = Random(seed)
    texts = ["a" * 300, "ab" * 150, "é語" * 60, generate_prose(seed, 40)]
    for _ in range(60):
        slice_starts = (
            (text, rng.randrange(len(text))) for text in rng.choices(texts, k=4)
        )
        texts.append(
            "".join(
                text[start : start + rng.randint(1, 90)] for text, start in slice_starts
            )
        )
    return dict(zip(rng.sample(range(-100, 100), len(texts)), texts))


def test_query_matches_sliding_window_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.repeated_bytes(
            read_column_by_doc_id(small_dir), 50
        ).items()
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("min_bytes", "sizes"),
    [(50, TaskSizes(piece=37, block=900, shard=300, probes=200)), (3, TaskSizes())],
)
def test_removes_overlapping_duplicates_regardless_of_task_sizes(
    spark, min_bytes, sizes
):
    texts = make_overlapping_texts(min_bytes)
    rows = remove_repeated_bytes(documents(spark, texts), min_bytes, sizes).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    }
    assert actual == brute_force.repeated_bytes(texts, min_bytes)
    assert all(row.kept_text == row.kept_bytes.decode(errors="replace") for row in rows)


def test_match_requires_min_bytes_within_one_earlier_document(spark):
    text = generate_prose(1)
    texts = {1: text[:60], 2: text[60:120], 3: text[11:109], 4: f"#{text[10:60]}#"}
    texts[5] = text[200:] * 2
    modified_df = remove_repeated_bytes(documents(spark, texts)).where("n_removed > 0")
    assert_same_rows(
        modified_df.select("doc_id", "n_removed", "kept_text"), [(4, 50, "##")]
    )


def test_handles_edge_case_rows(spark):
    rows = check_edge_case_results(remove_repeated_bytes(edge_case_documents(spark)))
    assert rows.pop(2)[0].kept_text == ""
    assert all(
        row.kept_text == (row.text or "") for group in rows.values() for row in group
    )
    assert remove_repeated_bytes(documents(spark, {})).collect() == []


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, np.uint16)).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(PASSAGES, PASSAGES, st.integers(1, 9))
def test_matching_statistics_agree_with_naive_search(
    indexed_texts, query_texts, max_length
):
    def get_longest_match_length(suffix: bytes) -> int:
        lengths = range(min(len(suffix), max_length) + 1)
        return max(
            n
            for n in lengths
            if n == 0 or any(suffix[:n] in text for text in indexed_texts)
        )

    expected = [
        get_longest_match_length(text[start:])
        for text in query_texts
        for start in range(len(text) + 1)
    ]
    assert (
        RunLengthIndex.of(indexed_texts)
        .matching_statistics(query_texts, max_length)
        .tolist()
        == expected
    )


def test_duplicates_add_at_most_two_index_runs():
    text = generate_prose(1).encode()
    assert (
        len(RunLengthIndex.of([text] * 50).keys)
        <= len(RunLengthIndex.of([text]).keys) + 2
    )


def test_anchors_are_sparse_and_consistent_across_identical_windows():
    passages = [
        text.encode() for text in make_overlapping_texts(0).values() if len(text) >= 50
    ]
    anchor_by_window, n_windows = {}, 0
    anchor_ranges = Anchoring.sparse(50).stretches(passages)
    for passage_index, first, last, fingerprint in zip(*anchor_ranges):
        for start in range(first, last + 1):
            assert (
                anchor_by_window.setdefault(
                    passages[passage_index][start : start + 50], fingerprint
                )
                == fingerprint
            )
            n_windows += 1
    assert n_windows == sum(len(passage) - 49 for passage in passages)
    assert len(anchor_ranges.first) < n_windows / 10
