"""Parity sketches that prune most near-duplicate candidates using a few bits per shingle, with no false negatives.

Each shingle flips one bit of its text's sketch. Shared shingles flip the same bits, so the Hamming distance between
two sketches is a lower bound on the size of the symmetric difference of their shingle sets. Widths are powers of
two, so a wide sketch can be XOR-folded to a narrower width.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensity.llm.blocks import Batches, to_utf8_bytes, iter_text_blocks
from propensity.llm.minhash import MinHash

_MIN_BITS_PER_SHINGLE = 2
_WORDS_PER_STEP = 1 << 17


def sketch(shingles: np.ndarray) -> bytes:
    """Build the parity sketch of a set of shingle hashes, with two to four bits per shingle and at least 64 bits."""
    width = 1 << max(_MIN_BITS_PER_SHINGLE * len(shingles) - 1, 63).bit_length()
    return np.packbits(
        np.bincount((shingles % width).astype(np.intp), minlength=width) & 1
    ).tobytes()


def _xor_fold(sketch_bytes: bytes, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch_bytes, np.uint64).reshape(-1, n_words)
    )


def candidate_pair_mask(
    sketches: Sequence[bytes], sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return a symmetric mask that is false where set sizes or sketches prove Jaccard similarity below ``percent``."""
    mask = np.zeros((len(sizes), len(sizes)), bool)
    size_order = np.argsort(sizes)
    widths = np.array([len(sketches[row]) // 8 for row in size_order])
    for width, n_at_width in zip(*np.unique_counts(widths)):
        rows = size_order[widths >= width]
        rows = rows[percent * sizes[rows] <= 100 * sizes[rows[n_at_width - 1]]]
        folded = np.stack([_xor_fold(sketches[row], width) for row in rows], axis=1)
        batch_size = max(_WORDS_PER_STEP // folded.size, 1)
        for start in range(0, n_at_width, batch_size):
            end = min(start + batch_size, n_at_width)
            smaller = rows[start:end, None]
            larger = rows[start:]
            hamming = np.bitwise_count(
                folded[:, start:end, None] ^ folded[:, None, start:]
            ).sum(axis=0, dtype=np.int32)
            min_diff = np.maximum(hamming, sizes[larger] - sizes[smaller])
            mask[smaller, larger] = (100 + percent) * min_diff <= (100 - percent) * (
                sizes[smaller] + sizes[larger]
            )
    return mask | mask.T


def filter_candidate_assignments(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the assignments whose ``doc_id`` may match a document in the same ``tile`` with a different ``known``.

    Sketches are computed map-side, so only sketches are shuffled to the tiles. In a tile with two ``home`` groups,
    only cross-group pairs count, since documents with the same ``home`` are compared in their own tiles.
    """

    def compute_sketches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            shingle_sets = list(map(minhash.shingles, to_utf8_bytes(block["text"])))
            sketch_cols = {
                "size": list(map(len, shingle_sets)),
                "sketch": list(map(sketch, shingle_sets)),
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **sketch_cols})

    def filter_tile(tile: pa.Table) -> pa.Table:
        home_differs, known_differs = (
            np.not_equal.outer(*[tile[name].to_numpy()] * 2)
            for name in ("home", "known")
        )
        is_eligible = home_differs if home_differs.any() else known_differs
        may_match = candidate_pair_mask(
            tile["sketch"].to_pylist(), tile["size"].to_numpy(), minhash.percent
        )
        candidates = tile.drop_columns(["size", "sketch"]).filter(
            (may_match & is_eligible).any(axis=1)
        )
        return candidates.group_by(
            candidates.column_names, use_threads=False
        ).aggregate([])

    sketches = texts.mapInArrow(
        compute_sketches, "doc_id long, size long, sketch binary"
    )
    return (
        assignments.join(sketches, "doc_id")
        .groupBy("tile")
        .applyInArrow(filter_tile, assignments.schema)
    )
