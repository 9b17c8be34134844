"""Test that chunk-based deduplication matches full-text comparison, regardless of chunk size or fingerprint collisions."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from propensity.llm import exact_duplicates, jobs, tables
from propensity.llm.exact_duplicates import (
    split_into_chunks,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import Doc, frame, generate_text, count_rows_by

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected_duplicate_groups(docs: list[Doc]) -> Counter:
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0), reverse=True
    ):
        groups[brute_force.ascii_lower(doc.text)].append(doc.doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_groups_match_full_text_comparison(spark, corpus):
    assert count_rows_by(
        jobs.exact_copies(spark, corpus.source), *COLUMNS
    ) == expected_duplicate_groups(corpus.docs)


def test_fingerprint_collisions_and_reordered_chunks_cause_no_false_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "MAX_BROADCAST_BYTES", 0)
    parts = ["one.", "ONE.", "two.", "É.", "é.", "one. ", "X\n", "x\n"]
    docs = [
        Doc(i, text)
        for i, text in enumerate(
            a + b + c for a in parts for b in parts for c in ["", *parts]
        )
    ]
    groups = group_exact_duplicates(
        frame(spark, docs), mean_bytes=2, fingerprint_bits=1
    )
    assert count_rows_by(groups, *COLUMNS) == expected_duplicate_groups(docs)


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = generate_text(0, 20_000)
    texts = [text, f"{text[:999]}new words{text[999:]}", "z" * 9_000]
    rows = (
        frame(spark, texts)
        .orderBy("doc_id")
        .select(split_into_chunks(col("text"), 256))
        .collect()
    )
    before, after, no_boundary_chunks = chunks = [row[0] for row in rows]
    assert list(map("".join, chunks)) == texts
    assert len(before) > 300 and len(set(after) - set(before)) <= 3
    assert max(map(len, no_boundary_chunks)) <= 8 * 256


@pytest.mark.parametrize("max_broadcast_keys", [0, tables.MAX_BROADCAST_KEYS])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, odd_corpus, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    docs = odd_corpus.frame(spark)
    deduplicated = count_rows_by(drop_exact_duplicates(docs), *docs.columns)
    assert deduplicated <= count_rows_by(docs, *docs.columns)
    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept, _ in expected_duplicate_groups(odd_corpus.docs)
        if is_kept
    ]
    assert Counter(row[0] for row in deduplicated.elements()) == Counter(expected_ids)
