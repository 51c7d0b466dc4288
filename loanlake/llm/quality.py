"""Line-level quality filtering, using only Spark expressions and no shuffle.

Each line is evaluated independently. Failing lines are removed, and a document that loses too much
of its text as a result is rejected (Penedo et al., "The RefinedWeb dataset", 2023).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.corpus import pack_columns, unpack_columns, text_or_empty
from loanlake.llm.expressions import (
    bind,
    adjacent_duplicates,
    total,
    with_computed_once,
    words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Lower-case patterns for website and licence notices.
BOILERPLATE = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    r"(?:copyright|©) ?(?:\(c\) ?)?\d{4}",
    "licen[sc]ed under",
    "released under the .* licen[sc]e",
    "spdx-license-identifier",
    "privacy policy",
    "cookie policy",
    "(?:uses?|use of|accept|accept all) cookies",
    "terms of (?:use|service)",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

# Lines that contain only a link or button label.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "(?:sign|log) ?(?:in|up|out)",
    "(?:read|learn|show) more",
    "(?:next|previous)(?: page| post)?",
    "back to top",
    "skip to (?:main )?content",
    "share(?: this)?",
    "click here",
)

_SYMBOL = "[#*$%&|<>]"
_SEPARATOR = r"\||[>»›·•/](?<=\s.)(?=\s)"
_PUNCTUATION_RUN = "[!?#*$%&~^=]{2,}"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]{0,3}(?:\s|$)|[。！？।؟]"""

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    Attributes:
        min_words: Documents with fewer words are rejected.
        max_repeat_percent: Maximum percentage of a document's words in repeated word trigrams.
        max_lost_percent: Maximum percentage of a document's words that line filtering may remove.
        short_line_words: Lines with at most this many words are checked for boilerplate and must
            contain sentence-ending punctuation.
        max_separator_percent: A line is navigation if it has more separators than this per 100
            words, and at least two.
        max_mark_percent: A line is noise if it has more punctuation runs, such as ``!!``, than this
            per 100 words, and at least two.
        boilerplate: Lower-case patterns. A short line matching any of them is boilerplate.
        menu_entries: Lower-case patterns that match entire navigation lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    short_line_words: int = 25
    max_separator_percent: int = 20
    max_mark_percent: int = 25
    boilerplate: tuple[str, ...] = BOILERPLATE
    menu_entries: tuple[str, ...] = MENU_ENTRIES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document line by line and flag whether to keep it.

    Rows are evaluated independently, so duplicates get the same result. Null or empty text has no
    words and is rejected. Adds these columns:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts over the original text;
    - ``n_dup_lines``: lines with at least one word that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the document;
    - ``base_failed``: whether the document is too short or too repetitive;
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: removed lines, by
      first failed rule, and ``n_lost_words``, their total word count;
    - ``clean_text``: the remaining lines, including blank ones;
    - ``kept``: whether the document passes the filter.
    """
    text, lines = F.col("text"), F.col("lines")
    rows = pack_columns(docs, text_or_empty().alias("text"))
    rows = with_computed_once(
        rows,
        "lines",
        F.transform(F.split(text, "\n"), lambda x: _evaluate_line(x, rules)),
    )
    rows = with_computed_once(
        rows, "counts", bind(F.flatten(lines["words"]), _word_counts)
    )

    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    lines_with_words = F.filter(lines, lambda line: F.size(line["words"]) > 0)["text"]
    failed_lines = F.filter(lines, lambda line: line["failure"].isNotNull())
    n_lost_words = total(failed_lines, lambda line: F.size(line["words"]))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines["failure"], lambda failure: failure == rule)).cast(
            "bigint"
        )

    return unpack_columns(
        rows,
        {
            "n_words": n_words,
            "word_chars": F.col("counts.word_chars"),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint"),
            "n_dup_lines": (
                F.size(lines_with_words) - F.size(F.array_distinct(lines_with_words))
            ).cast("bigint"),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
            "n_lost_words": n_lost_words,
            "clean_text": F.array_join(
                F.filter(lines, lambda line: line["failure"].isNull())["text"], "\n"
            ),
            "kept": ~base_failed
            & (100 * n_lost_words <= rules.max_lost_percent * n_words),
        },
    )


def _evaluate_line(text: Column, rules: QualityRules) -> Column:
    """Return a struct of a line's ``text``, ``words`` and ``failure`` (first failed rule or null)."""

    def build_result(line_words: Column) -> Column:
        failure = _first_failed_rule(text, F.size(line_words).cast("bigint"), rules)
        return F.struct(
            text.alias("text"), line_words.alias("words"), failure.alias("failure")
        )

    return bind(words(text), build_result)


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def exceeds_density(pattern: str, percent: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > F.greatest(
            F.lit(1), n_words * percent / 100
        )

    def matches_short_line(patterns: tuple[str, ...], template: str) -> Column:
        if not patterns:
            return F.lit(False)
        return is_short & F.lower(line).rlike(template.format("|".join(patterns)))

    is_short = n_words <= rules.short_line_words
    is_navigation = exceeds_density(
        _SEPARATOR, rules.max_separator_percent
    ) | matches_short_line(rules.menu_entries, r"^\W*+(?:{})\W*+$")
    has_bad_punctuation = exceeds_density(_PUNCTUATION_RUN, rules.max_mark_percent) | (
        is_short & ~line.rlike(_SENTENCE_END)
    )
    return (
        F.when(n_words == 0, None)
        .when(is_navigation, "navigation")
        .when(matches_short_line(rules.boilerplate, "{}"), "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _word_counts(all_words: Column) -> Column:
    return F.struct(
        F.size(all_words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", all_words)).cast("bigint").alias("word_chars"),
        _words_in_repeated_windows(all_words).alias("n_repeat_words"),
    )


def _words_in_repeated_windows(all_words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find candidates, then compare them exactly."""

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return total(gaps, lambda gap: F.least(gap, F.lit(_WINDOW_WORDS)))

    first_words = F.slice(
        all_words, 1, F.greatest(F.size(all_words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    # Pack each n-gram into a long: hash in the high 32 bits, start index in the low 32.
    packed = F.transform(
        first_words,
        lambda _, start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start,
    )
    candidates = adjacent_duplicates(
        F.sort_array(packed), lambda x: F.shiftright(x, 32)
    )
    duplicates = adjacent_duplicates(
        F.sort_array(F.transform(candidates, unpack_ngram)),
        lambda ngram: ngram["words"],
    )
    return bind(F.sort_array(duplicates["start"]), count_covered_words)
