"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

Each count is quantised to a level on a logarithmic scale, and the key is inserted once per level up to that level.
A lookup probes successive levels until one misses, so false positives can overestimate a level but never
underestimate it. Each entry sets five bits in each of two 64-bit words. Most absent keys are rejected by the first
word, in a single memory access, and the second word squares the false positive rate.

The upper 32 bits of a key select its shard. Only the lower 32 bits are used within a shard, so only those need to
be shuffled. With half a million keys per shard, this truncation adds about 20% more false positives.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from propensity.llm.blocks import mix64

_MAX_COUNT = 1 << 56

# Lookup table from a 12-bit value to a 64-bit mask; each 6-bit half of the value selects one bit.
_TWO_BIT_MASKS = np.array(
    [1 << (value & 63) | 1 << (value >> 6) for value in range(4096)], np.uint64
)


@dataclass(frozen=True)
class LogQuantiser:
    """Maps counts to logarithmic levels whose lower bounds start at 1 and grow by a factor of ``base``."""

    base: float

    @property
    def starts(self) -> np.ndarray:
        """The inclusive lower bound of each level, starting with level 0."""
        starts = [0, 1]
        while starts[-1] < _MAX_COUNT:
            starts.append(max(math.ceil(starts[-1] * self.base), starts[-1] + 1))
        return np.array(starts)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise each count to its level."""
        return np.searchsorted(self.starts, counts, side="right") - 1

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        starts = self.starts
        return ((starts[:-1] + starts[1:] - 1) / 2).take(levels, mode="clip")


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width shards, so that sorted keys are also sorted by shard."""
    return ((keys >> 32) * n_shards >> 32).astype(np.intp)


def _get_probe_masks(
    keys: np.ndarray, level: int, probe: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and five-bit mask for one of the two probes at ``level``."""
    hashes = mix64(keys.astype(np.uint64, copy=False) << 32 | 2 * level + probe)
    signed_hashes = hashes.view(np.int64)
    masks = (
        _TWO_BIT_MASKS[signed_hashes & 4095]
        | _TWO_BIT_MASKS[signed_hashes >> 12 & 4095]
        | 1 << (hashes >> 24 & 63)
    )
    return ((hashes >> 32) * n_words >> 32).astype(np.intp), masks


def build_shard(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build one shard's bit array as 64-bit words, sized for its number of entries."""
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for probe in range(2):
            np.bitwise_or.at(words, *_get_probe_masks(keys, level, probe, len(words)))
    return words


class LogFrequencyFilter(NamedTuple):
    """The concatenated bit arrays of all shards, with each shard's offset and size in words."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, n_shards: int, shards: Iterable[tuple[int, bytes]]
    ) -> "LogFrequencyFilter":
        """Concatenate ``(shard_id, bytes)`` pairs in arrival order. Missing shards are empty and share a zero word."""
        words = bytearray(8)
        starts = np.zeros(n_shards, np.intp)
        sizes = np.ones(n_shards, np.uint64)
        for shard_id, shard_bytes in shards:
            starts[shard_id], sizes[shard_id] = len(words) // 8, len(shard_bytes) // 8
            words += shard_bytes
        return cls(np.frombuffer(words, np.uint64), starts, sizes)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level: the number of consecutive levels that match before the first miss."""
        shard_ids = get_shard_ids(keys, len(self.starts))
        starts = self.starts[shard_ids]
        sizes = self.sizes[shard_ids]
        levels = np.zeros(len(keys), np.uint16)
        active_indices = np.arange(len(keys))
        level = 0
        while len(active_indices):
            level += 1
            for probe in range(2):
                word_indices, masks = _get_probe_masks(keys, level, probe, sizes)
                hits = np.flatnonzero(
                    self.words[starts + word_indices] & masks == masks
                )
                active_indices = active_indices[hits]
                keys = keys[hits]
                starts = starts[hits]
                sizes = sizes[hits]
            levels[active_indices] = level
        return levels
