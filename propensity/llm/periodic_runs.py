"""Detect and collapse periodic word repetitions, which are typical of degenerate generated text and spam.

Words are split on ASCII whitespace, compared exactly and indexed from 0. A *run* is a maximal periodic span of
words: no adjacent word extends it with the same smallest period.

At each scale ``b = 1, 2, 4, ...`` the words are split into blocks of size ``b``, and a convolution finds where each
block recurs ``b`` to ``2b - 1`` words later. A run with a period in that range makes several consecutive blocks recur
at exactly that distance, and this match chain is then extended word by word. The worst-case cost per text is
``O(n log^2 n)``, and no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from propensity.llm.blocks import (
    Batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_blocks,
)
from propensity.llm.convolution import find_occurrences
from propensity.llm.tables import select_texts

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

# Convolve blocks in batches of this many words so that the transforms fit in the CPU cache.
_WORDS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class PeriodicRunRule:
    """Thresholds for reporting a run: at least ``min_length`` words and ``min_exponent`` repetitions of its period."""

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self) -> None:
        if self.min_exponent < 4:
            raise ValueError(
                "a chain of blocks proves a period only from four repeats on"
            )


def find_runs(docs: DataFrame, rule: PeriodicRunRule = PeriodicRunRule()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` sorted by start and period, and ``collapsed`` text.

    Runs may overlap or nest. The collapsed text drops every word that falls after the first period of any run and
    joins the rest with single spaces. Null, empty and blank texts have no words or runs, and long texts are never
    truncated. Duplicate rows each produce a result, null IDs are preserved, other columns are ignored, and empty
    input returns no rows.
    """

    def search_partition(batches: Batches) -> Batches:
        return (_find_runs_in_block(block, rule) for block in iter_text_blocks(batches))

    return select_texts(docs).mapInArrow(search_partition, _SCHEMA)


def strongest_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there is none. Ties go to the first."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def summarise_runs(doc_runs: DataFrame) -> DataFrame:
    """Reduce the output of ``find_runs`` to a summary that is cheap to store and compare.

    Returns each row's ``doc_id``, ``n_runs``, the ``strongest_run`` with its exponent in thousandths as
    ``exponent_milli``, and SHA-256 digests of the runs (as ``start,length,period`` lines) and of the collapsed text.
    """
    lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", *[run[name] for name in _RUN_FIELDS]), lit("\n")
        ),
    )
    return doc_runs.withColumn("best", strongest_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs_in_codes(
    codes: np.ndarray, min_exponent: int, max_length: int
) -> np.ndarray:
    """Return the start, length and period of every run in ``codes``, assuming no run exceeds ``max_length``.

    The first and last codes must be unique sentinels.
    """
    runs, block_size = np.empty((3, 0), np.int64), 1
    max_gaps = _distances_to_next_equal(codes)
    covered_end = np.zeros(len(codes), np.int64)
    while min_exponent * block_size <= max_length:
        if (
            block_starts := _find_candidate_blocks(max_gaps, covered_end, block_size)
        ).size:
            start, end, period = _find_match_chains(codes, block_starts, block_size)
            # A long enough chain spans two periods, so a chain inside an earlier run also has that run's period.
            is_seed = (end - start + 2 * (block_size - 1) >= min_exponent * period) & (
                covered_end[start] < end
            )
            start = start[is_seed]
            end = end[is_seed]
            period = period[is_seed]
            start -= _match_lengths(codes, start - 1, period, -np.arange(block_size))
            end += _match_lengths(codes, end, -period, np.arange(block_size))
            new_runs = np.stack([start, end - start, period])[
                :, end - start >= min_exponent * period
            ]
            np.maximum.at(covered_end, new_runs[0], new_runs[0] + new_runs[1])
            runs = np.hstack([runs, new_runs])
            covered_end = np.maximum.accumulate(covered_end)
        max_gaps = np.maximum(max_gaps[:-1:2], max_gaps[1::2])
        block_size = 2 * block_size
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _distances_to_next_equal(codes: np.ndarray) -> np.ndarray:
    """Return the distance from each code to its next occurrence, or ``len(codes)`` if there is none."""
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    distances = np.full(len(codes), len(codes), np.int32)
    distances[sorted_keys[:-1] & 0xFFFFFFFF] = np.minimum(
        np.diff(sorted_keys), len(codes)
    )
    return distances


def _find_candidate_blocks(
    max_gaps: np.ndarray, covered_end: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the start positions of the blocks that could belong to a new run.

    Prunes blocks with a word that does not recur soon enough, blocks whose entire search window lies in a run with
    a shorter period (Fine and Wilf, 1965), and blocks that are then left without an adjacent candidate.
    """
    starts = block_size * np.flatnonzero(max_gaps < 2 * block_size)
    starts = starts[covered_end[starts] < starts + 3 * block_size]
    return starts[
        (np.diff(starts, prepend=-2 * block_size) == block_size)
        | (np.diff(starts, append=-1) == block_size)
    ]


def _find_match_chains(
    codes: np.ndarray, block_starts: np.ndarray, block_size: int
) -> tuple[np.ndarray, ...]:
    """Chain adjacent blocks that recur at the same distance; return each chain's start, match end and distance."""
    window_offsets = np.arange(3 * block_size)[:, None]
    batch_size = max(_WORDS_PER_STEP // block_size, 1)
    batches = np.split(block_starts, range(batch_size, len(block_starts), batch_size))
    windows = (codes.take(batch + window_offsets, mode="clip") for batch in batches)
    offset, block_idx = np.nonzero(
        np.hstack([find_occurrences(w[:block_size], w[block_size:]) for w in windows])
    )
    starts = block_starts[block_idx]
    is_boundary = np.ones(len(block_idx) + 1, bool)
    is_boundary[1:-1] = (np.diff(offset) != 0) | (np.diff(starts) != block_size)
    distance = block_size + offset[is_boundary[:-1]]
    return (
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + block_size + distance,
        distance,
    )


def _match_lengths(
    codes: np.ndarray, origin: np.ndarray, distance: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the consecutive ``offsets`` from each origin at which the codes equal those ``distance`` away.

    Assumes a mismatch within ``offsets``, which holds because the block adjacent to the chain did not match.
    """
    indices = origin[:, None] + offsets
    return (
        codes.take(indices, mode="clip")
        != codes.take(indices + distance[:, None], mode="clip")
    ).argmax(axis=1)


def _find_runs_in_block(block: pa.RecordBatch, rule: PeriodicRunRule) -> pa.RecordBatch:
    """Search all texts in the batch as one concatenated sequence, delimited by unique sentinel codes."""
    trimmed = pc.ascii_trim_whitespace(block["text"].cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten()
    n_words = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    encoded = words.dictionary_encode()
    word_offsets = lengths_to_offsets(n_words)
    sentinel_idx = np.arange(len(word_offsets))
    codes = np.insert(
        encoded.indices.to_numpy(), word_offsets, len(encoded.dictionary) + sentinel_idx
    )

    all_runs = find_runs_in_codes(codes, rule.min_exponent, n_words.max())
    code_idx, length, period = all_runs[:, all_runs[1] >= rule.min_length]
    run_offsets = np.searchsorted(code_idx, word_offsets + sentinel_idx)
    row_idx = offsets_to_segment_ids(run_offsets)
    word_idx = code_idx - row_idx - 1
    runs = pa.StructArray.from_arrays(
        [word_idx - word_offsets[row_idx], length, period], _RUN_FIELDS
    )

    drop_starts, drop_ends = (
        np.bincount(word_idx + offset, minlength=len(words) + 1)
        for offset in (period, length)
    )
    keep_mask = (drop_starts - drop_ends).cumsum()[:-1] == 0
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[word_offsets], words.filter(keep_mask)
        ),
        " ",
    )
    columns = [
        block["doc_id"],
        n_words,
        pa.ListArray.from_arrays(run_offsets, runs),
        collapsed,
    ]
    return pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])
