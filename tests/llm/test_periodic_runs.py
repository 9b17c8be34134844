"""Tests that block convolution finds exactly the same periodic runs as a brute-force search over all periods."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm import convolution, jobs
from propensity.llm.periodic_runs import (
    PeriodicRunRule,
    find_runs,
    find_runs_in_codes,
    summarise_runs,
)
from tests.llm import brute_force
from tests.llm.corpora import frame, generate_text

# Generates sequences with nested and adjacent repeats.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=3),
    lambda children: st.builds(
        lambda parts, repeats: sum(parts, []) * repeats,
        st.lists(children, max_size=3),
        st.integers(1, 6),
    ),
    max_leaves=8,
)


def search(codes: list[int], min_exponent: int = 4) -> list[tuple[int, int, int]]:
    sentinel = max(codes, default=0) + 1
    runs = find_runs_in_codes(
        np.array([sentinel, *codes, sentinel + 1]), min_exponent, len(codes)
    )
    return [(start - 1, length, period) for start, length, period in runs.T.tolist()]


def test_transform_matches_polynomial_evaluation():
    prime = 97
    values = np.random.default_rng(0).integers(0, 97, (16, 3), dtype=np.uint64)
    root = pow(5, (prime - 1) // 16, prime)
    powers = np.array(
        [[pow(root, i * j, prime) for j in range(16)] for i in range(16)], np.uint64
    )
    assert np.array_equal(
        convolution.transform(values, root, prime), powers @ values % prime
    )


@pytest.mark.parametrize("size", [1, 2, 8, 64])
@pytest.mark.parametrize("largest", [1, 2**31 - 1])
def test_find_occurrences_matches_direct_comparison(size, largest):
    patterns, windows = np.split(
        largest * (np.random.default_rng(size).random((3 * size, 50)) < 0.5 / size),
        [size],
    )
    expected = [
        (windows[offset : offset + size] == patterns).all(axis=0)
        for offset in range(size)
    ]
    assert np.array_equal(
        convolution.find_occurrences(patterns, windows), expected
    ) and np.any(expected)


def test_sum_divisible_by_one_prime_is_not_a_false_positive():
    prime = 3 * 2**30 + 1
    pattern = np.array([[2**15], [2**15], [2**15], [1]], np.uint64)
    window = np.zeros((8, 1), np.uint64)
    assert not convolution.sum_squared_differences(pattern, window, prime, 5).any()
    assert not convolution.find_occurrences(pattern, window).any()


@given(NESTED_REPEATS_STRATEGY, st.integers(0, 5), st.integers(4, 6))
@settings(max_examples=300, deadline=None)
def test_finds_all_nested_runs(codes, offset, min_exponent):
    assert search(codes[offset:], min_exponent) == brute_force.runs(
        codes[offset:], 0, min_exponent
    )


def test_detects_runs_at_exactly_four_repeats_for_any_period_and_offset():
    rng = random.Random(0)
    for period in range(1, 70):
        for length in (4 * period - 1, 4 * period):
            prefix = list(range(100, 100 + rng.randrange(2 * period)))
            runs = search(prefix + [position % period for position in range(length)])
            assert runs == [(len(prefix), length, period)] * (length == 4 * period)


def test_long_nested_runs_avoid_quadratic_time():
    inner_runs = [(40_001 * i, 40_000, 1) for i in range(5)]
    assert search(([0] * 40_000 + [1]) * 5) == [
        inner_runs[0],
        (0, 200_005, 40_001),
        *inner_runs[1:],
    ]
    assert search([0, 1] * 300_000) == [(0, 600_000, 2)]


def test_runs_match_brute_force(spark, corpus):
    def build_expected_row(doc_id: int | None, words: list[str]) -> tuple:
        runs = brute_force.runs(
            words, max_period=5_000 if len(words) < 100_000 else 500
        )
        return doc_id, len(words), tuple(runs), brute_force.collapsed(words, runs)

    rows = jobs.looping_passages(spark, corpus.source).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed)
        for row in rows
    )
    assert actual == Counter(
        build_expected_row(doc.doc_id, brute_force.words(doc.text))
        for doc in corpus.docs
    )


def test_locates_and_collapses_overlapping_runs_in_many_documents(spark):
    def generate_nested_repeats(repeats: int, length: int) -> list[str]:
        """Return the first `length` words of the recurrence s[n] = s[n - 1] * repeats + s[n - 2]."""
        previous, words = ["é"], ["a"]
        while len(words) < length:
            previous, words = words, words * repeats + previous
        return words[:length]

    texts = [generate_nested_repeats(1 + i % 5, 7 * i) for i in range(200)]
    rows = (
        find_runs(frame(spark, [" \n".join(words) for words in texts]))
        .orderBy("doc_id")
        .collect()
    )
    for row, words in zip(rows, texts, strict=True):
        expected_runs = brute_force.runs(words)
        assert (row.runs, row.collapsed) == (
            expected_runs,
            brute_force.collapsed(words, expected_runs),
        )
    assert len({run.period for row in rows for run in row.runs}) > 8


def test_runs_do_not_cross_document_boundaries(spark):
    texts = ["a a a", "a a a", None, "a a a", *[generate_text(0, 9)] * 8, "A a a a a a"]
    assert find_runs(frame(spark, texts).coalesce(1)).filter("size(runs) > 0").isEmpty()


def test_summary_reports_first_run_on_exponent_tie(spark):
    docs = frame(
        spark, ["x " + "a b " * 6 + "c " * 6, "a b " * 6 + "c " * 7, "nothing"]
    )
    rows = [row[1:6] for row in sorted(summarise_runs(find_runs(docs)).collect())]
    assert rows == [
        (2, 1, 12, 2, 6_000),
        (2, 12, 7, 1, 7_000),
        (0, None, None, None, None),
    ]


def test_rejects_min_exponent_below_four():
    with pytest.raises(ValueError, match="four"):
        PeriodicRunRule(min_exponent=3)
