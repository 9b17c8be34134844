"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenised on ASCII whitespace, with A to Z lower-cased. Each text gets one end-of-text token, which also
serves as the context of its first word. Every training n-gram is counted, with no minimum frequency.

A size-limited filter is broadcast to the executors. It holds the most frequent n-grams (all of them for a small
corpus), so it resolves most lookups. The full filter stays sharded, and only keys missing from the broadcast filter
are shuffled to the shards. Texts are never shuffled, and hot keys cannot skew a shard.

As a baseline, unigrams are also counted exactly, keyed by a 63-bit hash, and use the same two-stage lookup.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    octet_length,
    shiftright,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from propensity.llm import blocks
from propensity.llm.blocks import (
    Batches,
    to_utf8_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    iter_text_blocks,
    unpack_segments,
)
from propensity.llm.bloom import (
    LogFrequencyFilter,
    LogQuantiser,
    build_shard,
    get_shard_ids,
)
from propensity.llm.lookups import (
    PreparedBlock,
    ShardedStores,
    StoreSpec,
    group_by_shard,
)
from propensity.llm.tables import text_hash, select_texts, text_or_empty
from propensity.runtime import run_concurrently, checkpoint_dataframe

# Additive smoothing constant, applied to each known token and to one extra bucket for out-of-vocabulary tokens.
PSEUDO_COUNT = 0.1

_END_TOKEN_HASH = np.uint64(0x2545F4914F6CDD1D)
_NO_NGRAM = 0

# Scoring uses about 40 bytes of memory per byte of a block, in addition to the filter.
_BLOCK_BYTES = 1 << 20

_TEXT_BYTES_PER_SHARD = 8 << 20
_KEYS_PER_SORT, _KEYS_PER_MERGE = 1 << 22, 1 << 19

# One task per shard serves lookups for up to this multiple of the number of training texts.
_TEXTS_PER_CHUNK = 8

# The lowest level in the broadcast filter uses two entries, since a false positive there would report a rare n-gram
# as frequent. For the same reason its shards are small, so that few keys collide on their lower 32 bits.
_GUARD_ENTRIES = 2
_BYTES_PER_BROADCAST_SHARD = 32 << 10

# The two shard kinds, and the size in bytes of a token's key plus its exact count.
_LEVELS, _TOKENS, _BYTES_PER_TOKEN = 0, 1, 16

_SHARD_SCHEMA = (
    "kind long, shard long, content binary, n_keys long, total long, mass double, "
    "key array<long>, level array<long>, n array<long>"
)
_SCORE_SCHEMA = "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double"

Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters of the n-gram model.

    Attributes:
        order: The maximum n-gram length, in tokens.
        base: The ratio between adjacent quantised count levels.
        bits_per_entry: Filter bits per entry; 16 bits gives a false positive rate of about 0.1%.
        concentration: Smoothing strength. For a context seen ``c`` times, the lower-order estimate has the weight of
            ``concentration * c ** growth`` observations.
        growth: The exponent relating a context's count to the number of distinct tokens that follow it.
        max_broadcast_bytes: The size limit of the broadcast filter. Exact counts use up to an additional 25%.
    """

    order: int = 2
    base: float = 1.5
    bits_per_entry: int = 16
    concentration: float = 12.0
    growth: float = 0.7
    max_broadcast_bytes: int = 16 << 20


def hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and the token offsets of each text.

    Row ``n - 1`` holds the hash of the n-gram ending at each token. Unigram keys are odd and all others are even.
    An n-gram that would extend past the start of its text gets ``_NO_NGRAM``.
    """
    hashes_per_text = [
        np.append(blocks.hash_words(text), _END_TOKEN_HASH)
        for text in to_utf8_bytes(texts)
    ]
    tokens = np.concatenate(hashes_per_text)
    offsets = lengths_to_offsets(list(map(len, hashes_per_text)))
    position = np.arange(len(tokens)) - offsets[offsets_to_segment_ids(offsets)]
    keys = [tokens | 1]
    for min_position in range(order - 1):
        keys.append(
            np.where(
                position >= min_position,
                mix64(np.roll(keys[-1], 1)) + tokens << 1,
                _NO_NGRAM,
            )
        )
    return np.stack(keys), offsets


def _merge_counts(parts: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*parts))
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[sort_indices], starts, dtype=np.int64)


def _merge_count_stream(parts: Iterable[Counts]) -> Counts:
    """Merge a stream of keys and counts in batches of bounded size."""
    pending = []
    for part in parts:
        pending.append(part)
        if sum(len(keys) for keys, _ in pending[1:]) >= _KEYS_PER_MERGE:
            pending = [_merge_counts(pending)]
    return _merge_counts(pending)


def _count_keys(found: Iterable[np.ndarray]) -> Iterator[Counts]:
    """Yield partial counts for a stream of keys, using one buffer that is sorted and flushed when full."""

    def sort_and_count(keys: np.ndarray) -> Counts:
        keys.sort()
        is_last = np.append(keys[1:] != keys[:-1], True)
        counts = np.diff(np.flatnonzero(is_last).astype(np.int32), prepend=np.int32(-1))
        return keys[is_last], counts

    buffer = np.empty(_KEYS_PER_SORT, np.uint64)
    n_buffered = 0
    for keys in found:
        while len(keys):
            if n_buffered == len(buffer):
                yield sort_and_count(buffer)
                n_buffered = 0
            chunk, keys = np.split(keys, [len(buffer) - n_buffered])
            buffer[n_buffered : n_buffered + len(chunk)] = chunk
            n_buffered += len(chunk)
    if n_buffered:
        yield sort_and_count(buffer[:n_buffered])


def _read_levels(content: bytes, keys: np.ndarray) -> np.ndarray:
    return LogFrequencyFilter.of(1, [(0, content)] if content else []).levels(keys)


def _read_counts(content: bytes, tokens: np.ndarray) -> np.ndarray:
    """Look up exact token counts (0 if missing) in ``content``, which holds sorted keys followed by their counts."""
    stored_keys, counts = np.frombuffer(
        content or bytes(_BYTES_PER_TOKEN), np.uint64
    ).reshape(2, -1)
    indices = np.searchsorted(stored_keys, tokens, side="right") - 1
    return counts[indices] * (stored_keys[indices] == tokens)


_STORES = (
    StoreSpec(np.uint32, np.int16, _read_levels),
    StoreSpec(np.uint64, np.int64, _read_counts),
)


def _broadcast_keys(shards: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """Derive broadcast filter keys by hashing the shard ID and lower 32 key bits, which are all a shard retains."""
    return mix64(np.uint64(shards) << 32 | keys.astype(np.uint32))


def _build_model_shards(
    shard: int,
    rows: Iterable[pa.RecordBatch],
    settings: NgramSettings,
    n_candidates: int,
) -> pa.RecordBatch:
    """Build one shard of each kind, listing its ``n_candidates`` most frequent keys as broadcast candidates."""

    def iter_partial_counts() -> Iterator[Counts]:
        for batch in rows:
            for kind, key_type in ((_LEVELS, np.uint32), (_TOKENS, np.uint64)):
                kind_rows = batch.filter(batch["kind"].to_numpy() == kind)
                yield unpack_segments(kind_rows["keys"], key_type).astype(
                    np.uint64
                ), unpack_segments(kind_rows["counts"], np.int32)

    (keys, counts), quantiser = _merge_count_stream(
        iter_partial_counts()
    ), LogQuantiser(settings.base)
    levels = quantiser.levels(counts)
    is_token = keys & 1 == 1

    def build_row(
        kind: int, content: np.ndarray, indices: np.ndarray, lookup_keys: np.ndarray
    ) -> dict:
        top = indices[
            np.argsort(-levels[indices].astype(np.int16), kind="stable")[:n_candidates]
        ]
        totals = {
            "n_keys": len(indices),
            "total": int(counts[indices].sum()),
            "mass": quantiser.counts(levels[indices]).sum(),
        }
        candidates = {
            "key": lookup_keys[top].view(np.int64),
            "level": levels[top],
            "n": counts[top],
        }
        return {
            "kind": kind,
            "shard": shard,
            "content": content.tobytes(),
            **totals,
            **candidates,
        }

    filter_words = build_shard(keys, levels, settings.bits_per_entry)
    exact_counts = np.stack([keys, counts.view(np.uint64)])
    levels_row = build_row(
        _LEVELS, filter_words, np.arange(len(keys)), _broadcast_keys(shard, keys)
    )
    return pa.RecordBatch.from_pylist(
        [
            levels_row,
            build_row(
                _TOKENS, exact_counts[:, is_token], np.flatnonzero(is_token), keys
            ),
        ]
    )


class NgramScorer(NamedTuple):
    """The broadcast part of the model: n-grams at level ``lowest`` or above, and exact counts of frequent tokens.

    ``mass`` and ``exact_mass`` are the quantised and exact total token counts, including pseudo-counts.
    """

    settings: NgramSettings
    n_shards: int
    lowest: int
    frequent: tuple[np.ndarray, ...]
    frequent_tokens: bytes
    mass: float
    exact_mass: float

    def prepare(self, block: pa.RecordBatch) -> PreparedBlock:
        """Probe the broadcast filter, returning partial results and the n-grams and tokens that need a shard lookup."""
        keys, offsets = hash_ngrams(block["text"], self.settings.order)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        filter_keys = _broadcast_keys(
            get_shard_ids(distinct_keys, self.n_shards), distinct_keys
        )
        relative_levels = (
            LogFrequencyFilter(*self.frequent).levels(filter_keys).astype(np.int16)
            - _GUARD_ENTRIES
        )
        levels = (
            np.where(relative_levels < 0, -1, relative_levels + self.lowest)
            * (distinct_keys != _NO_NGRAM)
        )[inverse]
        counts = _read_counts(self.frequent_tokens, distinct_keys)[inverse[0]]
        sums = [
            np.add.reduceat(values, offsets[:-1])
            for values in (counts > 0, np.log10(1 + counts / PSEUDO_COUNT))
        ]
        state = (
            block.select(["doc_id", "text_hash"]).to_pydict(),
            offsets,
            levels,
            *sums,
        )
        return state, (keys[levels < 0], keys[0, counts == 0])

    def conclude(
        self, state: tuple, lookup_results: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Score a block from its partial results and the levels and counts returned by the shard lookup."""
        (id_columns, offsets, levels, n_frequent, gain), (rare_levels, rare_counts) = (
            state,
            lookup_results,
        )
        n_tokens, levels = np.diff(offsets), levels.copy()
        levels[levels < 0], rare_text_indices = rare_levels, offsets_to_segment_ids(
            lengths_to_offsets(n_tokens - n_frequent)
        )
        n_known = n_frequent + np.bincount(
            rare_text_indices[rare_counts > 0], minlength=len(n_tokens)
        )
        # Score every token as out-of-vocabulary, then add the log-probability gain of each known token.
        gain = gain + np.bincount(
            rare_text_indices, np.log10(1 + rare_counts / PSEUDO_COUNT), len(n_tokens)
        )
        base_score = n_tokens * math.log10(PSEUDO_COUNT / self.exact_mass) + gain
        metrics = {"n_tokens": n_tokens, "n_known": n_known, "base_score": base_score}
        metrics["score"] = self._scores(levels, offsets)
        return pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in id_columns.items()}
            | metrics
        )

    def _scores(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        count, *higher_order_counts = LogQuantiser(self.settings.base).counts(levels)
        probability = np.minimum((count + PSEUDO_COUNT) / self.mass, 1)
        for raw_count in higher_order_counts:
            # An n-gram cannot occur more often than its prefix or suffix, so capping it removes many false positives.
            context_count = np.roll(count, 1)
            count = np.minimum(raw_count, np.minimum(context_count, count))
            weight = (
                self.settings.concentration
                * np.maximum(context_count, 1) ** self.settings.growth
            )
            probability = (count + weight * probability) / (context_count + weight)
            count[offsets[1:] - 1] = 0
        return np.add.reduceat(np.log10(probability), offsets[:-1])


def _build_broadcast_filter(
    offered: DataFrame, sizes: dict[int, int], settings: NgramSettings
) -> tuple[int, tuple]:
    """Return the lowest level cutoff at which the candidate n-grams fit in the broadcast filter, and that filter."""

    def estimate_bytes(min_level: int) -> float:
        entries = sum(
            n * (level - min_level + _GUARD_ENTRIES)
            for level, n in sizes.items()
            if level >= min_level
        )
        return entries * settings.bits_per_entry / 8

    levels = range(1, max(sizes, default=0) + 2)
    min_level = next(
        level
        for level in levels
        if estimate_bytes(level) <= settings.max_broadcast_bytes
    )

    def build_filter_shard(rows: pa.Table) -> pa.Table:
        entries = rows["level"].to_numpy() - min_level + _GUARD_ENTRIES
        words = build_shard(
            rows["key"].to_numpy().view(np.uint64), entries, settings.bits_per_entry
        )
        return pa.table({"shard": rows["shard"][:1], "words": [words.tobytes()]})

    n_shards = int(estimate_bytes(min_level)) // _BYTES_PER_BROADCAST_SHARD + 1
    shard = shiftright(shiftrightunsigned("key", 32) * n_shards, 32)
    selected = offered.filter(col("level") >= min_level).withColumn("shard", shard)
    filter_shards = (
        selected.groupBy("shard")
        .applyInArrow(build_filter_shard, "shard long, words binary")
        .toArrow()
    )
    return min_level, tuple(
        LogFrequencyFilter.of(n_shards, zip(*filter_shards.to_pydict().values()))
    )


def _build_broadcast_counts(
    offered: DataFrame, sizes: dict[int, int], settings: NgramSettings
) -> bytes:
    """Serialise the exact token counts for as many of the highest levels as fit in the broadcast budget."""
    max_tokens = settings.max_broadcast_bytes // 4 // _BYTES_PER_TOKEN
    selected_levels = [
        min_level
        for min_level in sizes
        if sum(n for level, n in sizes.items() if level >= min_level) <= max_tokens
    ]
    selected = (
        offered.filter(col("level").isin(selected_levels)).select("key", "n").toArrow()
    )
    table = np.stack([column.to_numpy().view(np.uint64) for column in selected.columns])
    return table[:, table[0].argsort()].tobytes()


class BloomLanguageModel(NamedTuple):
    """A trained model: the broadcast scorer, ``shards`` (``None`` if the scorer holds every key) and corpus size."""

    scorer: NgramScorer
    shards: ShardedStores | None
    n_texts: int
    n_tokens: int

    @classmethod
    def train(
        cls, docs: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> "BloomLanguageModel":
        """Train by counting all n-grams. Counts are pre-aggregated in each task, so frequent n-grams cause no skew."""
        n_texts, n_bytes = docs.agg(
            F.count("*"), F.sum(octet_length(text_or_empty()) + 1)
        ).first()
        n_shards = math.ceil((n_bytes or 1) * settings.order / _TEXT_BYTES_PER_SHARD)
        n_candidates = (
            8
            * settings.max_broadcast_bytes
            // (_GUARD_ENTRIES * settings.bits_per_entry * n_shards)
            + 16
        )

        def count_ngrams(batches: Batches) -> Batches:
            block_keys = (
                hash_ngrams(block["text"], settings.order)[0]
                for block in iter_text_blocks(batches, _BLOCK_BYTES)
            )
            for keys, counts in _count_keys(
                keys[keys != _NO_NGRAM] for keys in block_keys
            ):
                # Put the many singleton keys in separate rows, where their constant counts compress very well.
                for (kind, store), is_singleton in product(
                    enumerate(_STORES), (True, False)
                ):
                    mask = (keys.astype(np.uint8) & 1 == kind) & (
                        (counts == 1) == is_singleton
                    )
                    shards, *segments = group_by_shard(
                        n_shards,
                        keys[mask],
                        keys[mask].astype(store.key_type),
                        counts[mask],
                    )
                    kinds = np.full(len(shards), kind)
                    yield pa.record_batch(
                        [kinds, shards, *segments], ["kind", "shard", "keys", "counts"]
                    )

        def build_shard_rows(
            shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _build_model_shards(shard[0].as_py(), batches, settings, n_candidates)

        counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(
                count_ngrams, "kind long, shard long, keys binary, counts binary"
            )
        )
        shards = checkpoint_dataframe(
            counts.groupBy("shard").applyInArrow(build_shard_rows, _SHARD_SCHEMA)
        )
        scorer, n_tokens, is_fully_broadcast = cls._publish(shards, n_shards, settings)
        return cls(
            scorer,
            None if is_fully_broadcast else ShardedStores(shards, _STORES, n_shards),
            n_texts,
            n_tokens,
        )

    @staticmethod
    def _publish(
        shards: DataFrame, n_shards: int, settings: NgramSettings
    ) -> tuple[NgramScorer, int, bool]:
        """Return the scorer to broadcast, the number of training tokens, and whether the scorer holds every key."""
        candidates = shards.select("kind", inline(arrays_zip("key", "level", "n")))
        token_sums = [
            F.sum(when(col("kind") == _TOKENS, col(name)))
            for name in ("n_keys", "total", "mass")
        ]
        totals = shards.agg(*map(zeroifnull, [F.sum("n_keys"), *token_sums]))
        (n_keys, vocab_size, n_tokens, mass), level_counts = run_concurrently(
            shards.sparkSession,
            totals.first,
            candidates.groupBy("kind", "level").count().collect,
        )

        def make_build_job(kind: int, build_fn: Callable) -> Callable:
            sizes = {
                level: n for row_kind, level, n in level_counts if row_kind == kind
            }
            return partial(
                build_fn, candidates.filter(col("kind") == kind), sizes, settings
            )

        (min_level, ngram_filter), token_counts = run_concurrently(
            shards.sparkSession,
            make_build_job(_LEVELS, _build_broadcast_filter),
            make_build_job(_TOKENS, _build_broadcast_counts),
        )
        n_ngrams = sum(
            n
            for kind, level, n in level_counts
            if kind == _LEVELS and level >= min_level
        )
        smoothing_mass = PSEUDO_COUNT * (vocab_size + 1)
        scorer = NgramScorer(
            settings,
            n_shards,
            min_level,
            ngram_filter,
            token_counts,
            mass + smoothing_mass,
            n_tokens + smoothing_mass,
        )
        return (
            scorer,
            n_tokens,
            n_ngrams + len(token_counts) // _BYTES_PER_TOKEN == n_keys,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_tokens`` and ``score`` (the text's log10 probability) for each row.

        Also returns ``n_known``, the number of in-vocabulary tokens, and ``base_score``, the log10 probability under
        the smoothed exact unigram counts. A null or empty text is scored as just the end-of-text token, texts are
        never truncated, and duplicate rows each get a result. A model trained on no texts scores everything 0. Other
        columns are ignored, and an empty input gives an empty result.
        """
        settings, *scorer_fields = self.scorer
        rows = select_texts(docs, text_hash())
        broadcast_fields = docs.sparkSession.sparkContext.broadcast(scorer_fields)
        lightweight_scorer = self.scorer._replace(frequent=(), frequent_tokens=b"")

        def prepare_blocks(batches: Batches) -> Iterator[PreparedBlock]:
            return map(
                NgramScorer(settings, *broadcast_fields.value).prepare,
                iter_text_blocks(batches, _BLOCK_BYTES),
            )

        def score_partition(batches: Batches) -> Batches:
            return (
                lightweight_scorer.conclude(state, [0 * keys for keys in missing_keys])
                for state, missing_keys in prepare_blocks(batches)
            )

        if self.shards is None:
            return rows.mapInArrow(score_partition, _SCORE_SCHEMA)
        n_chunks = docs.count() // (_TEXTS_PER_CHUNK * self.n_texts) + 1
        sorted_rows = rows.sortWithinPartitions("doc_id", "text_hash")
        return self.shards.look_up(
            sorted_rows,
            prepare_blocks,
            lightweight_scorer.conclude,
            _SCORE_SCHEMA,
            n_chunks,
        )
