"""Test that Bloom filter scores approximate those from exact n-gram counts and rank texts as expected."""

import math
import random
import re
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from propensity.llm import jobs, language_model, lookups
from propensity.llm.bloom import LogFrequencyFilter, LogQuantiser, build_shard
from propensity.llm.language_model import BloomLanguageModel, NgramSettings
from tests.llm import brute_force
from tests.llm.corpora import frame, generate_text, count_rows_by

END_TOKEN = None


def tokenize(text: str | None) -> list[str | None]:
    return [*brute_force.words(brute_force.ascii_lower(text)), END_TOKEN]


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [NgramSettings.max_broadcast_bytes, 20_000],
    ids=["whole", "frequent"],
)
def test_scores_approximate_exact_count_model(
    spark, corpus, monkeypatch, max_broadcast_bytes
):
    limited_settings = NgramSettings(max_broadcast_bytes=max_broadcast_bytes)
    train_with_limit = partial(BloomLanguageModel.train, settings=limited_settings)
    monkeypatch.setattr(BloomLanguageModel, "train", train_with_limit)
    monkeypatch.setattr(language_model, "_KEYS_PER_SORT", 50_000)
    monkeypatch.setattr(language_model, "_KEYS_PER_MERGE", 50_000)
    held_out = [
        doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 10 == 0
        for doc in corpus.docs
    ]
    tokenized_docs = [tokenize(doc.text) for doc in corpus.docs]
    settings = NgramSettings()
    train = [
        tokens
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
    ]
    unigrams = Counter(token for tokens in train for token in tokens)
    bigrams = Counter(
        bigram for tokens in train for bigram in pairwise([END_TOKEN, *tokens])
    )
    total = unigrams.total()

    def unigram_prob(token: str | None) -> float:
        return (unigrams[token] + 0.1) / (total + 0.1 * (len(unigrams) + 1))

    def bigram_prob(context: str | None, token: str | None) -> float:
        weight = settings.concentration * max(unigrams[context], 1) ** settings.growth
        return (bigrams[context, token] + weight * unigram_prob(token)) / (
            unigrams[context] + weight
        )

    def expected_row(doc_id: int | None, is_held_out: bool, tokens: list) -> tuple:
        scores = sum(math.log10(unigram_prob(t)) for t in tokens), sum(
            math.log10(bigram_prob(*p)) for p in pairwise([END_TOKEN, *tokens])
        )
        return (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in unigrams for token in tokens),
            total,
            *scores,
        )

    expected = map(
        expected_row, [doc.doc_id for doc in corpus.docs], held_out, tokenized_docs
    )
    actual = jobs.language_model_scores(spark, corpus.source).collect()
    sorted_rows = [
        sorted(rows, key=lambda row: (repr(row[:5]), row[5]))
        for rows in (actual, expected)
    ]
    for estimated, exact in zip(*sorted_rows, strict=True):
        assert estimated[:5] == exact[:5]
        assert estimated.base_score == pytest.approx(exact[5], rel=1e-9)
        assert estimated.score == pytest.approx(exact[6], rel=0.05, abs=0.5)


def test_outperforms_unigram_baseline_on_held_out_text(spark, sample_corpus):
    held_out = jobs.language_model_scores(spark, sample_corpus.source).filter(
        "held_out"
    )
    assert held_out.selectExpr("sum(score) > sum(base_score)").first()[0]


@pytest.mark.parametrize("order", [2, 3])
def test_word_order_affects_score(spark, order):
    rng = random.Random(0)
    phrases = [generate_text(i, 6) for i in range(40)]
    unseen, *train = [" ".join(rng.choices(phrases, k=20)) for _ in range(200)]
    shuffled = " ".join(rng.sample(unseen.split(), 120))
    model = BloomLanguageModel.train(frame(spark, train), NgramSettings(order))
    scored = model.score(
        frame(spark, [unseen, shuffled, generate_text(0, 120, "east")])
    )
    scores = dict(scored.select("doc_id", "score").collect())
    assert 0 > scores[0] > scores[1] + 50 > scores[2]


def test_sharded_filter_does_not_shuffle_text_and_is_batch_size_invariant(
    spark, odd_corpus, monkeypatch, capsys
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 2_000)
    docs = odd_corpus.frame(spark).filter("doc_id IS NULL OR doc_id NOT IN (200, 201)")
    settings = NgramSettings(order=3, max_broadcast_bytes=1_000)
    model = BloomLanguageModel.train(docs.filter("doc_id BETWEEN 50 AND 59"), settings)
    assert (
        model.shards.n_shards > 10
        and model.scorer.lowest > 1
        and model.scorer.frequent[0].nbytes <= 1_016
    )
    (scores := model.score(docs)).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(exchange_inputs) == 2 and not any(
        "text" in columns for columns in exchange_inputs
    )

    expected = count_rows_by(scores, *scores.columns)
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 5_000)
    monkeypatch.setattr(lookups, "_KEYS_PER_PARCEL", 5_000)
    assert (
        count_rows_by(model.score(docs.union(docs)), *scores.columns)
        == expected + expected
    )


def test_duplicated_training_documents_score_highest(spark):
    texts = [generate_text(i, 300) for i in range(200)]
    model = BloomLanguageModel.train(
        frame(spark, texts + texts[:20]), NgramSettings(max_broadcast_bytes=10_000)
    )
    top_scoring = (
        model.score(frame(spark, texts)).orderBy("score", ascending=False).limit(20)
    )
    assert {row.doc_id for row in top_scoring.collect()} == set(range(20))


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    quantiser = LogQuantiser(1.5)
    levels = quantiser.levels(counts)
    assert np.all(np.abs(quantiser.counts(levels) / counts - 1) <= 0.26)
    bloom_filter = LogFrequencyFilter.of(
        1, [(0, build_shard(keys, levels, NgramSettings.bits_per_entry).tobytes())]
    )
    assert np.all(bloom_filter.levels(keys) >= levels)
    assert (
        np.mean(bloom_filter.levels(keys) > levels)
        < 0.002
        > np.mean(bloom_filter.levels(absent_keys) > 0)
    )
