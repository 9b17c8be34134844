"""Test that the fill-in-the-middle transform matches a pure-Python reference and round-trips exactly."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from propensity.llm.infilling import InfillingConfig, MultibyteIndex
from tests.llm.corpora import EDGE_CASE_TEXTS, Doc, frame, random_texts, count_rows_by

COLUMNS = "doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"


def expected_row(doc: Doc, settings: InfillingConfig) -> tuple:
    text, (prefix_sentinel, suffix_sentinel, middle_sentinel) = (
        doc.text or "",
        settings.marks,
    )
    if settings.unit == "token":
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    else:
        units = [
            unit
            for char in text
            for unit in [char]
            + [""] * (len(char.encode()) - 1) * (settings.unit == "byte")
        ]
    digest = hashlib.sha256(
        f"{settings.seed}:{text if doc.doc_id is None else doc.doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in settings.marks)
        or sample_hash % 100 >= settings.percent
    ):
        return doc.doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    form = "spm" if order_hash % 100 < settings.spm_percent else "psm"
    context = (
        suffix_sentinel + suffix + prefix_sentinel + prefix
        if form == "spm"
        else prefix_sentinel + prefix + suffix_sentinel + suffix
    )
    return (
        doc.doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + middle_sentinel + middle,
        text,
    )


def actual_rows(docs, settings: InfillingConfig) -> Counter:
    restored = settings.restored(col("output"), col("form"))
    return count_rows_by(
        settings.rearrange(docs).withColumn("restored", restored), *COLUMNS
    )


def test_infilling_matches_reference_and_round_trips(spark, corpus):
    assert actual_rows(corpus.frame(spark), InfillingConfig()) == Counter(
        expected_row(doc, InfillingConfig()) for doc in corpus.docs
    )


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(100, 50),
        InfillingConfig(100, 50, "char", 1),
        InfillingConfig(100, 50, "byte", 2, "«pre»", "«suf»", "«mid»"),
    ],
)
def test_every_unit_splits_on_character_boundaries(spark, settings):
    sentinel_like_texts = [
        "<P",
        "S> x <",
        "a <M> b",
        "<<P S>> <M",
        "«pre",
        "«mid»",
        "<",
        ">",
    ]
    docs = [
        Doc(i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *sentinel_like_texts] * 5 + random_texts(400)
        )
    ]
    assert actual_rows(frame(spark, docs), settings) == Counter(
        expected_row(doc, settings) for doc in docs
    )


def test_all_null_texts_are_not_transformed(spark):
    assert actual_rows(frame(spark, [Doc(None, None)] * 2), InfillingConfig(100)) == {
        (None, 0, "plain", None, None, "", ""): 2
    }


@given(st.text())
def test_multibyte_index_converts_offsets_both_ways_and_omits_ascii(text):
    data = text.encode()
    index = MultibyteIndex.of(np.frombuffer(data, np.uint8))
    byte_offsets = [len(text[:n_chars].encode()) for n_chars in range(len(text) + 1)]
    assert len(index.bytes) == sum(not char.isascii() for char in text)
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == byte_offsets
    assert np.array_equal(
        index.to_chars(np.arange(len(data) + 1)),
        np.searchsorted(byte_offsets, np.arange(len(data) + 1)),
    )


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("|p|", "<s>", "<m>"), ("<p>", "p", "<m>"), ("", "s", "m")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="two ways"):
        InfillingConfig(50, 80, "token", 0, *marks)
