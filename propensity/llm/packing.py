"""Pack tokenized documents into training sequences using online sum-of-squares bin packing.

A document is split only when necessary, into full sequences and one remainder. The remainder is assigned to the open
or new sequence that minimizes the sum of squared counts of open sequences per fill level. Balancing these counts
keeps a gap of almost every size available (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from propensity.llm.blocks import (
    Batches,
    CachingEncoder,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    iter_text_blocks,
)
from propensity.llm.tables import select_texts
from propensity.llm.tokenizer_files import TokenizerFile
from propensity.runtime import shuffle_width

DOCS_PER_STREAM = 16_384

_ID_BYTES = 4
_SEQUENCE_BITS = 32

# Byte-level vocabularies map these non-printable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = (*range(33), *range(127, 161), 173)


class SumOfSquaresPacker:
    """Online bin packer for chunks. ``levels[h]`` is the number of open sequences that hold ``h`` tokens."""

    def __init__(self, capacity: int):
        self.levels = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._open: dict[int, list[int]] = defaultdict(list)
        self._n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place the next chunk and return its sequence index and offset. Ties go to the highest fill level."""
        max_level = self._capacity - length
        # Change in the sum of squares from adding the chunk at each level; empty and full sequences are excluded.
        open_counts = self.levels[1 : max_level + 1]
        cost_delta = 2.0 * self.levels[length:] + 1
        cost_delta[max_level] = 0
        cost_delta[1:] += np.where(open_counts, 1 - 2 * open_counts, np.inf)
        level = max_level - int(cost_delta[::-1].argmin())
        if level:
            sequence = self._open[level].pop()
            self.levels[level] -= 1
        else:
            sequence = self._n_sequences
            self._n_sequences += 1
        if level < max_level:
            self._open[level + length].append(sequence)
            self.levels[level + length] += 1
        return sequence, level


def _build_pre_token_encoder(tokenizer: Tokenizer) -> Callable[[bytes], list[int]]:
    """Build a pre-token encoder. Alphabetic words go directly to a byte-level model, which is twice as fast."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    has_added_words = any(
        t.content.replace(" ", "a").isalpha()
        for t in tokenizer.get_added_tokens_decoder().values()
    )
    use_fast_path = (
        is_byte_level and tokenizer.normalizer is None and not has_added_words
    )
    byte_to_char = [
        256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
        for byte in range(256)
    ]

    def encode(term: bytes) -> list[int]:
        text = term.decode()
        if use_fast_path and text.removeprefix(" ").isalpha():
            return [
                token.id
                for token in model.tokenize(
                    term.decode("latin-1").translate(byte_to_char)
                )
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def _assign_streams(
    docs: DataFrame, capacity: int, docs_per_stream: int, seed: int
) -> DataFrame:
    """Hash documents into streams and sort each stream in a seeded order independent of the input partitioning.

    Short texts come last, by descending length, to fill gaps that would otherwise be padded when the stream ends.
    """
    n_streams = max(math.ceil(docs.count() / docs_per_stream), 1)
    n_partitions = min(n_streams, shuffle_width(docs.sparkSession))
    hashed = select_texts(docs).withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "text")
    )
    assigned = hashed.withColumn("stream", pmod("draw", lit(n_streams)).cast("int"))
    sort_keys = (
        "stream",
        least(octet_length("text"), lit(2 * capacity)).desc(),
        "draw",
        "doc_id",
    )
    return (
        assigned.repartitionById(n_partitions, "stream")
        .sortWithinPartitions(*sort_keys)
        .drop("draw")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1_024,
    end_id: int = 0,
    docs_per_stream: int = DOCS_PER_STREAM,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack its chunks into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and ``ids`` as little-endian uint32 values. A null or empty text
    yields only ``end_id``. Duplicate rows are each packed, long texts span as many sequences as needed, and ties go
    to the fullest sequence. Other columns are ignored, and empty input returns no rows.

    Streams of about ``docs_per_stream`` documents are packed in parallel; longer streams need less padding. A
    retried task sees the same documents in the same order, so placements are deterministic.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_file = TokenizerFile.read(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        encoder = CachingEncoder(_build_pre_token_encoder(tokenizer_file.load()))
        current_stream, packer = None, None

        def place_chunks(
            streams: np.ndarray, lengths: np.ndarray
        ) -> Iterator[tuple[int, int]]:
            nonlocal current_stream, packer
            for stream, length in zip(streams.tolist(), lengths.tolist()):
                if stream != current_stream:
                    current_stream, packer = stream, SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(length)
                yield stream << _SEQUENCE_BITS | sequence, offset

        for block in iter_text_blocks(batches):
            encoded = encoder(tokenizer_file.split(block["text"]))
            bounds = encoded.offsets.to_numpy()
            ids, doc_tokens = (
                np.insert(encoded.values.to_numpy().astype("<u4"), bounds[1:], end_id),
                np.diff(bounds) + 1,
            )
            chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
            row_idx = offsets_to_segment_ids(chunk_offsets)
            start = (np.arange(len(row_idx)) - chunk_offsets[row_idx]) * capacity
            length = np.minimum(doc_tokens[row_idx] - start, capacity)
            sequence_id, offset = zip(
                *place_chunks(block["stream"].to_numpy()[row_idx], length)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_idx].astype(np.int64),
                    "sequence_id": sequence_id,
                    "offset": offset,
                    "ids": pack_segments(ids, lengths_to_offsets(length)),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return _assign_streams(docs, capacity, docs_per_stream, seed).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Group chunks by ``sequence_id`` into ``ids`` padded to ``capacity``, with their ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return chunks.groupBy("sequence_id").agg(
        padded.alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["length"].alias("lengths"),
    )
