"""Brute-force, single-machine reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_BASE_SECRETS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of a text."""
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (" ".join(words[i : i + shingle_words]) for i in starts)
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in columns),
        2,
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, linking by Hamming distance."""
    component_by_id = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        distance = ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        if distance <= max_distance and component_by_id[a] is not component_by_id[b]:
            merged = component_by_id[a] | component_by_id[b]
            component_by_id.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_id.items()}


def text_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words.

    The last element of the result is the baseline low-quality flag.
    """
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
    )


def top_k(
    queries: dict[int, list[int]], candidates: dict[int, list[int]], k: int
) -> list[tuple]:
    """Return (query id, rank, candidate id, score) for each query's top k by dot product."""
    rows = []
    for query_id, query in queries.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return rows


def repeated_bytes(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's duplicate byte spans and the bytes left after removing them."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + window] for i in range(len(data) - window + 1)]
        duplicate_mask = bytearray(len(data))
        for i, content in enumerate(windows):
            if content in seen_windows:
                duplicate_mask[i : i + window] = b"x" * window
        seen_windows.update(windows)
        remaining = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining
    return results


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the base secret patterns, in text order."""
    findings = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(_BASE_SECRETS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def kneser_ney_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the cross-entropy of a normalised text under standard interpolated Kneser-Ney."""

    def extract_ngrams(chars: str) -> list[str]:
        padded = "^" * (order - 1) + chars
        return [padded[i : i + order] for i in range(len(chars))]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = counts_by_context[ngram[:-1]]
        count_of_counts = Counter(counts[len(ngram)].values())
        if not context_counts:
            return probability(ngram[1:])
        discount = min(
            max(
                (count_of_counts[1] + 1)
                / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
                0.1,
            ),
            0.9,
        )
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        text
    )
