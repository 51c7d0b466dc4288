import re
from collections import defaultdict
from itertools import chain, takewhile
from random import Random

from loanlake.llm import queries
from loanlake.llm.sentence_dedup import SpanLength, remove_repeated_sentences
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    read_column_by_doc_id,
    documents,
    edge_case_documents,
    check_edge_case_results,
    generate_prose,
)
from tests.sessions import LARGE_INPUT_CONF, configured

SENTENCE_PATTERN = re.compile(
    r"""(?s)\S.*?(?:(?<=[.!?])["')\]]{0,3}\s+|\n\s*|\Z)""", re.ASCII
)


def expand_sentence_spans(
    words: list[list[str]], length: SpanLength
) -> list[tuple[int, int]]:
    """Return the shortest spans satisfying `length` that start or end at each tokenized sentence."""
    spans = set()
    for origin in range(len(words)):
        forward_spans = [(origin, last + 1) for last in range(origin, len(words))]
        backward_spans = [(start, origin + 1) for start in range(origin, -1, -1)]
        for candidates in (forward_spans, backward_spans):
            for start, stop in candidates:
                n_words = sum(map(len, words[start:stop]))
                is_long = (
                    stop - start >= length.sentences or n_words >= length.enough_words
                )
                if is_long and n_words >= length.min_words:
                    spans.add((start, stop))
                    break
    return sorted(spans)


def common_prefix_length(left: list[str], right: list[str]) -> int:
    """Return the length of the longest common prefix of two word lists."""
    return sum(takewhile(bool, map(str.__eq__, left, right)))


def reference_deduplicate(
    texts: dict[int, str], length: SpanLength
) -> list[tuple[int, str]]:
    """Deduplicate texts by brute force, comparing each span with all its earlier occurrences."""
    contexts_by_span = defaultdict(list)
    deduplicated = []
    for doc_id, text in sorted(texts.items()):
        sentences, removed = SENTENCE_PATTERN.findall(text), set()
        words = [sentence.split() for sentence in sentences]
        windows = [
            (stop - length.sentences, stop)
            for stop in range(length.sentences, len(words) + 1)
        ]
        for start, stop in sorted({*windows, *expand_sentence_spans(words, length)}):
            span = tuple(chain(*words[start:stop]))
            left_context, right_context = list(chain(*words[:start]))[::-1], list(
                chain(*words[stop:])
            )
            match_lengths = (
                common_prefix_length(left_context, prev_left)
                + len(span)
                + common_prefix_length(right_context, prev_right)
                for prev_left, prev_right in contexts_by_span[span]
            )
            if any(match_length >= length.min_words for match_length in match_lengths):
                removed.update(range(start, stop))
            contexts_by_span[span].append((left_context, right_context))
        deduplicated.append(
            (doc_id, "".join(s for i, s in enumerate(sentences) if i not in removed))
        )
    return deduplicated


def deduplicate_texts(spark, texts, length=SpanLength()):
    return remove_repeated_sentences(documents(spark, texts), length).select(
        "doc_id", "kept_text"
    )


def make_sentence(seed: object, n_words: int) -> str:
    """Generate a single sentence of synthetic words."""
    return generate_prose(seed, n_words).replace(". ", " ")


def test_query_matches_reference(spark, small_dir):
    rows = queries.repeated_sentences(spark, small_dir).collect()
    expected = reference_deduplicate(read_column_by_doc_id(small_dir), SpanLength())
    assert_same_rows([(row.doc_id, row.kept_text) for row in rows], expected)
    assert all(
        row.n_bytes - row.n_removed == len(row.kept_text.encode()) for row in rows
    )
    assert 0 < sum(row.n_spans > 0 for row in rows) < len(rows) / 2


def test_salting_skewed_spans_does_not_change_result(spark):
    rng = Random(0)
    phrases = ["Yes. ", "No way!\n", "Why not?  ", "“So” it is.) ", "é\n\n"]
    texts = {n: "".join(rng.choices(phrases, [9, 1, 1, 1, 1], k=9)) for n in range(80)}
    length = SpanLength(sentences=3, min_words=1)
    with configured(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            deduplicate_texts(spark, texts, length),
            reference_deduplicate(texts, length),
        )


def test_removes_long_duplicate_passages_and_keeps_short_phrases(spark):
    passage = generate_prose("passage", 60)
    long_sentence = generate_prose("breathless", 55).replace(". ", " ")
    phrases = "Thanks. See you. Bye."
    cjk_text = "吾輩は猫である名前はまだ無い。" * 3
    texts = {
        1: f"{passage} {long_sentence} {phrases}",
        2: f"{generate_prose(2)} {passage.replace(' ', '  ')} {generate_prose(-2)}",
        3: f"{generate_prose(3)} {long_sentence} {generate_prose(-3)}",
        4: f"{generate_prose(4)} {phrases}",
        5: f"{generate_prose(5, 30)} {generate_prose(-5)} {generate_prose(5, 30)}",
        6: cjk_text,
        7: f"{cjk_text}終わり。",
    }
    expected = texts | {n: f"{generate_prose(n)} {generate_prose(-n)}" for n in (2, 3)}
    expected |= {5: f"{generate_prose(5, 30)} {generate_prose(-5)} ", 7: "終わり。"}
    assert_same_rows(deduplicate_texts(spark, texts), expected.items())


def test_exact_duplicate_is_removed_including_trailing_sentences(spark):
    sentence_lengths = [(10, 10, 35, 3, 4), (35, 29), (35, 2, 2, 2, 2)]
    texts = [
        " ".join(make_sentence((lengths, i), n) for i, n in enumerate(lengths))
        for lengths in sentence_lengths
    ]
    expected = texts + [""] * len(texts)
    assert_same_rows(
        deduplicate_texts(spark, dict(enumerate(texts * 2))), list(enumerate(expected))
    )


def test_removes_short_sentences_when_context_extends_match_to_min_words(spark):
    short_span = "Thanks. See you. Bye. "
    left = make_sentence("left", 30)
    right = make_sentence("right", 30)

    def wrap_in_context(seed: int, n_before: int, n_after: int) -> str:
        prefix = (
            [f"Opening{seed}", *left.split()[30 - n_before :]]
            if n_before
            else [f"Alone{seed}."]
        )
        suffix = [*right.split()[:n_after], f"closing{seed}."]
        return f"{' '.join(prefix)} {short_span}{' '.join(suffix)}"

    # The first occurrence of the four-word span shares no context with the later ones.
    context_sizes = [
        (0, 0),
        (28, 28),
        (25, 25),
        (8, 8),
        (16, 0),
        (0, 16),
        (8, 7),
        (15, 0),
        (0, 15),
    ]
    texts = {n: wrap_in_context(n, *sizes) for n, sizes in enumerate(context_sizes)}
    expected = texts | {n: texts[n].replace(short_span, "") for n in (2, 3, 4, 5)}
    assert_same_rows(deduplicate_texts(spark, texts), expected.items())


def test_matches_extend_within_one_document_in_scripts_without_spaces(spark):
    short_span = "はい。ええ。そう。"
    left = "名前はまだ無い" * 3 + "。"
    right = "見当がつかぬ" * 3
    first = f"猫{left}{short_span}{right}が。"
    second = f"吾輩{left}{short_span}{right}とも。"
    expected = first + second.replace(short_span, "")
    assert_same_rows(deduplicate_texts(spark, {1: first + second}), [(1, expected)])


def test_match_extension_agrees_with_reference_without_broadcast(spark):
    rng = Random(1)
    words = ["a ", "b ", "a. ", "b.\n"]
    texts = {
        n: "".join(rng.choices(words, [2, 1, 3, 1], k=25)) * (1 + n % 3)
        for n in range(60)
    }
    length = SpanLength(sentences=3, min_words=8, enough_words=11)
    with configured(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            deduplicate_texts(spark, texts, length),
            reference_deduplicate(texts, length),
        )


def test_handles_edge_case_rows(spark):
    rows = check_edge_case_results(
        remove_repeated_sentences(edge_case_documents(spark))
    )
    assert rows.pop(2)[0].kept_text == ""
    assert all(
        row.kept_text == (row.text or "") for group in rows.values() for row in group
    )
    assert remove_repeated_sentences(documents(spark, {})).collect() == []
