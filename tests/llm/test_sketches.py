"""Tests that sketch filtering has no false negatives and avoids shuffling texts just below the similarity threshold."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from propensity.llm.blocks import mix64
from propensity.llm.minhash import MinHash
from propensity.llm.sketches import (
    candidate_pair_mask,
    filter_candidate_assignments,
    sketch,
)
from tests.llm.corpora import replace_words, frame, generate_text, count_rows_by

SPANS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 40), st.integers(1, 300)), min_size=1, max_size=12
)


@given(SPANS_STRATEGY, st.integers(1, 100))
def test_candidate_mask_has_no_false_negatives_for_any_sketch_width(
    spans, threshold_pct
):
    hash_sets = [
        mix64(np.arange(start, start + size, dtype=np.uint64)) for start, size in spans
    ]
    is_candidate = candidate_pair_mask(
        list(map(sketch, hash_sets)), np.array(list(map(len, hash_sets))), threshold_pct
    )
    for i, j in combinations(range(len(hash_sets)), 2):
        a, b = set(hash_sets[i]), set(hash_sets[j])
        assert is_candidate[i, j] == is_candidate[j, i]
        assert is_candidate[i, j] or 100 * len(a & b) < threshold_pct * len(a | b)


def test_keeps_only_assignments_that_add_new_edges_among_templated_texts(spark):
    rng = random.Random(0)
    template = generate_text("template", 400)
    variants = [
        replace_words(template, *rng.sample(range(5, 395, 5), 6), mark=f"{i}.")
        for i in range(300)
    ]
    texts_df = frame(
        spark, [*variants, replace_words(variants[7], 2), replace_words(variants[8], 2)]
    ).select("doc_id", "text")
    same_block_df = texts_df.selectExpr(
        "1L AS tile", "0L AS home", "doc_id", "if(doc_id = 301, 8, doc_id) AS known"
    )
    cross_block_df = texts_df.selectExpr(
        "2L AS tile", "bigint(doc_id = 301) AS home", "doc_id", "doc_id AS known"
    )
    assignments_df = filter_candidate_assignments(
        same_block_df.union(same_block_df).union(cross_block_df), texts_df, MinHash(85)
    )
    assert count_rows_by(assignments_df, "tile", "doc_id") == dict.fromkeys(
        [(1, 7), (1, 300), (2, 8), (2, 301)], 1
    )
