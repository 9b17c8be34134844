"""Test that sequence packing preserves every token, needs little padding and follows the sum-of-squares heuristic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propensity.llm import jobs
from propensity.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import frame, random_texts, count_rows_by


def encode(texts: list[str | None]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]


def test_chunks_cover_every_document_and_fill_sequences_without_gaps(spark, corpus):
    chunks = jobs.packed_pieces(spark, corpus.source).collect()
    expected = [
        (
            doc.doc_id,
            start,
            len(ids[start : start + 1_024]),
            zlib.crc32(ids[start : start + 1_024]),
            len(ids),
        )
        for doc, ids in zip(corpus.docs, encode([doc.text for doc in corpus.docs]))
        for start in range(0, len(ids), 1_024)
    ]
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= 1_024
    assert sum(sequence_lengths.values()) >= 0.96 * 1_024 * len(sequence_lengths)


def test_multiple_streams_yield_complete_sequences_regardless_of_partitioning(spark):
    texts = random_texts(600)
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    docs = frame(spark, texts)
    chunks, repartitioned_chunks = (
        pack_documents(df, tokenizer_path, 128, docs_per_stream=50)
        for df in (docs, docs.repartition(7))
    )
    assert count_rows_by(chunks, *chunks.columns) == count_rows_by(
        repartitioned_chunks, *chunks.columns
    )
    expected, seen_doc_ids = encode(texts), []
    for sequence in assemble_sequences(chunks, 128, pad_id=7).collect():
        ids = np.concatenate([expected[doc_id] for doc_id in sequence.doc_ids])
        assert (
            sequence.ids
            == np.pad(ids, (0, 128 - len(ids)), constant_values=7).tobytes()
        )
        seen_doc_ids += sequence.doc_ids
    assert sorted(seen_doc_ids) == list(range(len(texts)))


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels: Counter) -> int:
        return sum(
            n**2 for level, n in Counter(fill_levels.values()).items() if level < 12
        )

    packer = SumOfSquaresPacker(12)
    fill_levels = Counter()
    for length in lengths:
        candidates = [
            sequence
            for sequence in [*fill_levels, len(fill_levels)]
            if fill_levels[sequence] + length <= 12
        ]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({sequence: length}))
            for sequence in candidates
        )
        sequence, offset = packer.place(length)
        assert sequence in candidates and offset == fill_levels[sequence]
        fill_levels[sequence] += length
        assert sum_of_squares(fill_levels) == min_cost == (packer.levels**2).sum()
