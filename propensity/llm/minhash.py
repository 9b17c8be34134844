"""Word shingling, circulant MinHash signatures, and banding for locality-sensitive hashing (LSH).

An initial permutation maps shingles to positions on a hash ring. A second assigns a value to each position, and
coordinate ``k`` of the signature is the minimum over all shingles with that permutation shifted by ``k`` positions
(Li and Li, "C-MinHash", 2022). All coordinates of a shingle can therefore be fetched in one contiguous read.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from propensity.llm.blocks import (
    Batches,
    to_utf8_bytes,
    mix64,
    iter_text_blocks,
    hash_words,
)
from propensity.llm.tables import text_hash, select_texts

_SHINGLES_PER_STEP = 1_024


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        percent: The minimum Jaccard similarity, in percent, for two shingle sets to be near duplicates.
        shingle_words: The number of words per shingle. A shorter text forms a single shingle.
        band_rows: The number of signature coordinates per band.
        max_miss: The maximum false negative rate, i.e. the probability that two sets exactly at the threshold share
            no band. The rate falls steeply above the threshold.
        ring_bits: The hash ring has ``2 ** ring_bits`` positions, which should far exceed the shingles per text.
        seed: The random seed for both permutations.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    max_miss: float = 1e-6
    ring_bits: int = 22
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or not 0 < self.max_miss < 1
            or min(self.shingle_words, self.band_rows) < 1
        ):
            raise ValueError(f"{self} describes no search")

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``max_miss``."""
        p_band_match = (self.percent / 100) ** self.band_rows
        return (
            1
            if p_band_match == 1
            else math.ceil(math.log(self.max_miss) / math.log(1 - p_band_match))
        )

    def least_overlap(self, size: int, min_other_size: int) -> int:
        """Return the minimum overlap between a set of ``size`` and any similar set of at least ``min_other_size``."""
        other_size = max(min_other_size, -(-size * self.percent // 100))
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing."""
        words = hash_words(text)
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for shift in range(1, width):
            hashes = hashes * 0x9E3779B97F4A7C15 + words[shift : shift + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial and circulant permutations, the latter extended cyclically to cover every shift."""
        rng = np.random.default_rng(self.seed)
        ring = np.arange(1 << self.ring_bits, dtype=np.uint32)
        initial_perm = rng.permutation(ring)
        circulant_perm = rng.permutation(ring)
        return initial_perm, np.resize(
            circulant_perm, len(ring) + self.bands * self.band_rows - 1
        )

    def signatures(
        self,
        shingle_sets: list[np.ndarray],
        initial_perm: np.ndarray,
        circulant_perm: np.ndarray,
    ) -> np.ndarray:
        """Return the MinHash signature matrix, with one row per shingle set."""
        shifts = sliding_window_view(circulant_perm, self.bands * self.band_rows)
        signatures = np.full(
            (len(shingle_sets), shifts.shape[1]), len(initial_perm), np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            positions = initial_perm[shingles >> 64 - self.ring_bits]
            for start in range(0, len(positions), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each signature and band, hashed from the band's index and coordinates."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for coordinates in signatures.reshape(-1, self.bands, self.band_rows).transpose(
            2, 0, 1
        ):
            keys = mix64(keys + coordinates)
        return keys.view(np.int64)

    def sign(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, 128-bit shingle set ``digest`` and ``buckets``."""
        permutations = docs.sparkSession.sparkContext.broadcast(self.permutations())

        def hash_batches(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches):
                shingle_sets = list(map(self.shingles, to_utf8_bytes(block["text"])))
                buckets = self.buckets(
                    self.signatures(shingle_sets, *permutations.value)
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "text_hash": block["text_hash"],
                        "n_shingles": list(map(len, shingle_sets)),
                        "digest": list(map(xxh3_128_digest, shingle_sets)),
                        "buckets": pa.ListArray.from_arrays(
                            range(0, buckets.size + 1, self.bands), buckets.ravel()
                        ),
                    }
                )

        schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>"
        return select_texts(docs, text_hash()).mapInArrow(hash_batches, schema)
