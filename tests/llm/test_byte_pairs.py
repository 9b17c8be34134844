"""Test that prefix tables match standard BPE, including after appends and edits, and that decoding round-trips."""

import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm import jobs
from propensity.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixEncoder,
    read_ranks,
)
from tests.llm.corpora import TEXT_STRATEGY, frame, generate_text, count_rows_by


@pytest.fixture(scope="module")
def vocabulary():
    return read_ranks(jobs.resolve_tokenizer_path(jobs.RANK_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PrefixEncoder(*vocabulary)


@pytest.fixture(scope="module")
def by_merging(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary[0])}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, jobs.resolve_tokenizer_path(jobs.RANK_FILE))


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, by_merging):
    def expected_digests(doc_id: int | None, text: str) -> tuple:
        ids = by_merging(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )

    result = jobs.byte_pair_digests(spark, corpus.source)
    assert count_rows_by(result, *result.columns) == Counter(
        expected_digests(doc.doc_id, doc.text or "") for doc in corpus.docs
    )


@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY | st.text() | st.text("ab0-=. ", max_size=80))
def test_prefix_table_ids_match_tiktoken(encoder, by_merging, text):
    assert encoder.ids(encoder.table(text.encode())) == by_merging(text)


@settings(deadline=None, max_examples=500)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_incremental_edit_matches_full_rebuild(encoder, prefix, old, new, suffix):
    prefix, old, new, suffix = map(str.encode, (prefix, old, new, suffix))
    table, _ = encoder.edit(
        prefix, old, new, suffix, encoder.table(prefix + old + suffix)
    )
    assert table == encoder.table(prefix + new + suffix)


def test_appends_and_edits_recompute_only_nearby_positions(spark, codec, by_merging):
    text = generate_text(0, 2_000)
    word = "".join(random.Random(0).choices("abcdef", k=5_000))
    changes = [
        (0, None, None, "s on"),
        (1, 500, 510, "né"),
        (2, 700, 720, None),
        (3, None, None, "x"),
        (4, 0, 9, "a"),
    ]
    docs = frame(spark, [text, text, text, word, None])
    edits = spark.createDataFrame(
        changes, "doc_id long, start int, end int, insert string"
    )
    rows = (
        codec.edit(docs.join(codec.prefix_tables(docs), "doc_id").join(edits, "doc_id"))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        text + "s on",
        f"{text[:500]}né{text[510:]}",
        text[:700] + text[720:],
        word + "x",
        "a",
    ]
    assert [(row.text, row.ids) for row in rows] == [
        (text, by_merging(text)) for text in expected
    ]
    assert max(row.n_computed for row in rows) < 50


def test_decode_returns_null_for_unknown_ids(spark, codec):
    encoded = codec.encode(frame(spark, ["naïve ☃", None]))
    assert dict(codec.decode(encoded).collect()) == {0: "naïve ☃".encode(), 1: b""}
    ids_df = spark.createDataFrame(
        [(0, None), (1, [-1]), (2, [5, 10**6]), (3, [None])],
        "doc_id long, ids array<int>",
    )
    assert dict(codec.decode(ids_df).collect()) == {0: b"", 1: None, 2: None, 3: None}


def test_code_point_classification_matches_tiktoken(encoder, by_merging):
    """Appending ``'s`` reveals the character class: a letter splits before the apostrophe, a mark groups with it."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        *range(0x40000, 0x110000, 97),
    ]
    text = "".join(f"{chr(code)}'s" for code in code_points)
    assert encoder.ids(encoder.table(text.encode())) == by_merging(text)
