"""Executor-side helpers that split bounded blocks of text into words or pre-tokens, using Arrow and NumPy arrays."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 2 << 20
MAX_CACHE_BYTES = 32 << 20

Batches = Iterable[pa.RecordBatch]

_LETTER = 1
_MARK = 2
_SOLID = 4
_BLANK = 8
_BREAK = 16

# Character classes inferred from a single UTF-8 byte. A _SOLID byte starts a character that cannot be whitespace.
_BYTE_CLASS_PATTERNS = {
    _LETTER: rb"[A-Za-z]",
    _MARK: rb"[!-&(-/:-@\[-`{-~]",
    _SOLID: rb"[!-~\xc3-\xe0\xe4-\xf4]",
    _BLANK: rb"[ \t-\r]",
    _BREAK: rb"[\t-\r]",
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        flag
        for flag, pattern in _BYTE_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)


class Terms(NamedTuple):
    """Dictionary-encoded term sequences: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: pa.BinaryArray, offsets: np.ndarray) -> "Terms":
        """Build an instance by dictionary-encoding ``terms``."""
        encoded = terms.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain freed memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of at most ``max_bytes`` of text, excluding each block's last row."""
    _release_memory()
    for batch in filter(len, batches):
        block_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // max_bytes
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)
    _release_memory()


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into a binary value, which Spark transfers much faster than a numeric array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_segments(segments: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the output of ``pack_segments`` into one flat array."""
    return np.frombuffer(b"".join(segments.to_pylist()), dtype)


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace, and return a 64-bit hash of each word."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit keys in which each output bit depends on all input bits."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


def find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask over positions 0 to ``len(data)``, true where ASCII rules alone guarantee a pre-token boundary.

    Boundaries fall before the last whitespace character preceding a word, also after it unless it is a space, and
    between a letter and a punctuation mark. A split regex for words, numbers and punctuation finds the same matches
    in the segments as in the full text. Rarer boundaries within a segment need Unicode tables and are left to it.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_non_whitespace = after & _SOLID != 0
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = (before & _BREAK != 0) & is_non_whitespace | (
        before & _LETTER != 0
    ) & (after & _MARK != 0)
    boundaries[:-2] |= (before & _BLANK != 0) & is_non_whitespace
    boundaries[[0, -1]] = True
    return boundaries


def pre_tokenize(texts: pa.Array, special_tokens: Sequence[str] = ()) -> Terms:
    """Split texts at the positions from ``find_safe_boundaries``, except inside or just before a special token."""
    encoded_texts = to_utf8_bytes(texts)
    data = b"".join(encoded_texts)
    text_offsets = lengths_to_offsets(list(map(len, encoded_texts)))
    boundaries = find_safe_boundaries(data)
    for token in special_tokens:
        for match in re.finditer(re.escape(token.encode()), data):
            boundaries[max(match.start() - 1, 0) : match.end()] = False
    # Clear any boundary before a text's last byte, as it may have been inferred from the first byte of the next text.
    boundaries[text_offsets - 1] = False
    boundaries[text_offsets] = True
    offsets = np.flatnonzero(boundaries)
    return Terms.of(
        pack_segments(np.frombuffer(data, np.uint8), offsets),
        np.searchsorted(offsets, text_offsets),
    )


class CachingEncoder:
    """Encodes blocks of pre-tokens as token ids, calling ``encode`` only on cache misses."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, terms: Terms) -> pa.ListArray:
        """Return the token ids of each text."""
        term_indices = pc.index_in(self._known, terms.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(terms.distinct), -1)
        cache_indices[term_indices[term_indices >= 0]] = np.flatnonzero(
            term_indices >= 0
        )
        misses = terms.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, pa.array(map(self._encode, misses.to_pylist()), self._ids.type)]
        )
        if self._known.nbytes + misses.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known, self._ids = pa.concat_arrays([self._known, misses]), ids
        ids_per_term = ids.take(cache_indices).take(terms.codes)
        return pa.ListArray.from_arrays(
            ids_per_term.offsets.take(terms.offsets), ids_per_term.values
        )
