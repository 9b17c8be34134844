"""Test that near-duplicate detection matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from propensity.llm import jobs, near_duplicates
from propensity.llm.components import connected_components
from propensity.llm.minhash import MinHash
from propensity.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import Doc, replace_words, frame, generate_text, count_rows_by


def assert_matches_brute_force(groups, docs, threshold_percent):
    actual = count_rows_by(groups, "doc_id", "n_shingles", "component_id", "kept")
    expected = brute_force.near_duplicate_groups(docs, threshold_percent)
    assert actual == Counter(
        {(*row, row[0] == row[2]): n for row, n in expected.items()}
    )


def test_groups_match_brute_force(spark, corpus):
    assert_matches_brute_force(jobs.near_copies(spark, corpus.source), corpus.docs, 85)


def test_no_missed_matches_with_skewed_buckets_chains_and_threshold_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MAX_RANKED_SHINGLES", 150)
    rng = random.Random(0)
    base = generate_text("base", 150)
    passage = generate_text("passage", 120)
    chain_words = generate_text("road", 400).split()
    variants = [
        replace_words(base, *rng.sample(range(0, 150, 7), rng.randint(1, 5)))
        for _ in range(120)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(i // 2, 30)} {i}" for i in range(60)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 280, 7)]
    # The first 85 and the last 84 of the same 100 shingles: exactly at the threshold, and just below it.
    numbered_words = [f"w{i}" for i in range(104)]
    borderline = [
        " ".join(part)
        for part in (numbered_words, numbered_words[:89], numbered_words[-88:])
    ]
    texts = variants + shared_prefix_texts + chain + borderline
    rng.shuffle(texts)
    docs = [Doc(i, text) for i, text in enumerate(texts)]
    assert_matches_brute_force(
        group_near_duplicates(frame(spark, docs), MinHash(85), block_docs=8), docs, 85
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_corpus):
    docs = odd_corpus.frame(spark).filter("doc_id IS NULL OR doc_id NOT IN (200, 201)")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    dropped = count_rows_by(docs, *docs.columns) - count_rows_by(
        deduplicated, *docs.columns
    )
    assert Counter(row[0] for row in dropped.elements()) == {
        202: 1,
        203: 1,
        205: 2,
        None: 1,
    }


def test_signature_is_minimum_under_each_circular_shift_of_permutation():
    minhash = MinHash(ring_bits=10)
    initial_permutation, values = minhash.permutations()
    assert sorted(initial_permutation) == sorted(values[:1024]) == list(range(1024))
    shingles = minhash.shingles(generate_text(0, 40).encode())
    positions = initial_permutation[shingles >> 54]
    (signature,) = minhash.signatures([shingles], initial_permutation, values)
    assert list(signature) == [
        np.roll(values[:1024], -shift)[positions].min()
        for shift in range(len(signature))
    ]


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash(ring_bits=18)
    permutations = minhash.permutations()
    match_rates = []
    for seed in range(40):
        words = [f"{seed}.{i}" for i in range(1_504)]
        shingle_sets = [
            minhash.shingles(" ".join(part).encode())
            for part in (words[:1_354], words[150:])
        ]
        match_rates.append(
            np.equal(*minhash.signatures(shingle_sets, *permutations)).mean()
        )
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.015)


@given(
    st.integers(1, 100),
    st.integers(1, 200),
    st.integers(0, 30),
    st.integers(0, 30),
    st.integers(0, 50),
)
def test_similar_sets_satisfy_overlap_lower_bound(
    threshold_percent, shared, left_only, right_only, size_reduction
):
    if 100 * shared >= threshold_percent * (shared + left_only + right_only):
        assert (
            MinHash(threshold_percent).least_overlap(
                shared + left_only, shared + right_only - size_reduction
            )
            <= shared
        )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(path), *[(500, leaf) for leaf in range(200, 300)], (900, 900)]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
