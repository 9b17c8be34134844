"""Test language identification on held-out texts and the rejection of low-confidence predictions."""

import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase

import pytest
import zstandard

from propensity.llm import jobs
from propensity.llm.language import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from tests.llm.corpora import Corpus, Doc, frame, generate_text, count_rows_by


def is_held_out(doc: Doc) -> bool:
    return doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 4 == 2


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    rows = jobs.language_guesses(spark, corpus.source).collect()
    expected = [
        (doc.doc_id, is_held_out(doc), not any(map(str.isalpha, doc.text or "")))
        for doc in corpus.docs
    ]
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == Counter(expected)
    assert {row.lang_pred for row in rows} <= {
        "und",
        *(doc.lang for doc in corpus.docs if doc.lang),
    }
    assert all(0 <= row.score <= 1 for row in rows)


def test_identifies_held_out_texts_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    predictions = {
        row.doc_id: row
        for row in jobs.language_guesses(spark, sample_corpus.source).collect()
    }
    correct = [
        predictions[doc.doc_id].lang_pred == doc.lang
        for doc in sample_corpus.docs
        if is_held_out(doc)
    ]
    assert sum(correct) >= 0.95 * len(correct)
    relabelled = [
        doc._replace(lang="xx", source=None) if is_held_out(doc) else doc
        for doc in sample_corpus.docs
    ]
    rerun_df = jobs.language_guesses(
        spark, Corpus.write(tmp_path, relabelled[::-1]).source
    )
    assert {row.doc_id: row for row in rerun_df.collect()} == predictions


def test_scores_full_text_and_rejects_low_margins(spark, odd_corpus):
    dictionaries = train_dictionaries(odd_corpus.frame(spark))
    texts = [
        f"{generate_text(-1, 2_000, 'north')} {generate_text(-1, 9_000, 'south')}",
        "αβγ δεζηθ ικλμν ξοπρσ τυφχψω",
    ]
    predictions = (
        identify_languages(frame(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [predictions[0].lang_pred, *[row.rejected for row in predictions]] == [
        "south",
        False,
        True,
    ]


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    identical_dictionaries = dict.fromkeys("ba", generate_text(1, 500).encode())
    predictions = identify_languages(
        frame(spark, [generate_text(2)]), identical_dictionaries
    )
    assert count_rows_by(predictions, "lang_pred", "score", "rejected") == {
        ("b", 0.0, True): 1
    }


def test_dictionaries_respect_size_limits(spark, sample_corpus):
    docs = sample_corpus.frame(spark)
    for size_limit in ({"dictionary_bytes": 2_000}, {"total_bytes": 8_000}):
        dictionaries = train_dictionaries(docs, 16, **size_limit)
        assert len(dictionaries) == 4 and all(
            1_000 < len(content) <= 2_000 for content in dictionaries.values()
        )
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(docs, total_bytes=3_000)


def test_identifies_hundreds_of_languages_without_rejections(spark):
    rng = random.Random(0)
    vocabularies = {
        f"l{i}": ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(40)]
        for i in range(300)
    }
    texts = [
        Doc(i, " ".join(rng.sample(words, 30)), lang)
        for lang, words in vocabularies.items()
        for i in (0, 1)
    ]
    docs = frame(spark, texts)
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter("doc_id = 0"))
    )
    assert count_rows_by(predictions, "lang", "lang_pred", "rejected") == {
        (lang, lang, False): 2 for lang in vocabularies
    }


def test_predictions_match_brute_force_compression(spark, odd_corpus):
    dictionaries = train_dictionaries(odd_corpus.frame(spark))

    def compressed_size(words: bytes, content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(5, dictionary, write_content_size=False)
        return sum(
            len(compressor.compress(words[start : start + 4_096]))
            for start in range(0, len(words), 4_096)
        )

    def expected_row(doc: Doc) -> tuple:
        words = b" ".join(re.findall(rb"[a-z\x80-\xff]+", doc.text.lower().encode()))
        sizes = [
            (compressed_size(words, content), index, name)
            for index, (name, content) in enumerate(dictionaries.items())
        ]
        (best, _, lang), (second, *_), _ = sorted(sizes)
        return doc.doc_id, lang, 1 - best / second, 1 - best / second < 0.02

    docs = [
        Doc(i, generate_text(-i, 1 + i * i, ("north", "south", "east")[i % 3]))
        for i in range(40)
    ]
    predictions = identify_languages(frame(spark, docs), dictionaries)
    assert count_rows_by(
        predictions, "doc_id", "lang_pred", "score", "rejected"
    ) == Counter(map(expected_row, docs))


def test_drop_unidentified_keeps_confident_rows_and_preserves_columns(
    spark, odd_corpus
):
    docs = odd_corpus.frame(spark)
    before, after = (
        count_rows_by(df, *docs.columns)
        for df in (docs, drop_unidentified(docs, train_dictionaries(docs)))
    )
    assert after < before
    assert (
        {100, 101, 102, 104, 204}
        <= {row[0] for row in before - after}
        <= {None, 204, *range(100, 200)}
    )
