"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.llm.corpora import Doc


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingles(text: str | None, shingle_size: int = 5) -> frozenset[tuple[str, ...]]:
    tokens = words(ascii_lower(text))
    return frozenset(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def near_duplicate_groups(docs: list[Doc], threshold_percent: int) -> Counter:
    """Return each document's id, shingle count and connected component's minimum id, using all-pairs Jaccard similarity."""
    doc_shingles = [(doc.doc_id, shingles(doc.text)) for doc in docs]
    neighbours = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(
        [pair for pair in doc_shingles if pair[0] is not None and pair[1]], 2
    ):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_percent * (
                len(left) + len(right) - intersection_size
            ):
                neighbours[left_id].add(right_id)
                neighbours[right_id].add(left_id)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return Counter(
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in doc_shingles
    )


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def runs(
    tokens: list, min_length: int = 6, min_exponent: int = 4, max_period: int = 2**31
) -> list[tuple[int, ...]]:
    """Return the start, length and period of every run (maximal repetition) by checking each period at each position."""
    token_ids = np.unique(tokens, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, min(len(tokens) // min_exponent, max_period) + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], token_ids[period:] != token_ids[:-period], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for index in np.flatnonzero(lengths >= max(min_length, min_exponent * period)):
            period_by_span.setdefault(
                (int(boundaries[index]), int(lengths[index])), period
            )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(tokens: list[str], detected_runs: list[tuple[int, ...]]) -> str:
    dropped_positions = {
        position
        for start, length, period in detected_runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        token
        for position, token in enumerate(tokens)
        if position not in dropped_positions
    )
