"""Look up 64-bit keys in sharded stores that are too large to broadcast, without shuffling the source texts.

Each task batches the unresolved keys of several text blocks into a *request*, identified by the ``parcel`` column.
Distinct keys are sent to their shards in one packed row per request and shard, and the values come back in the same
order. The only other data sent is a compressed *context*: the task's per-block state and the routing information
that maps each value back to its key.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, lit, pmod
from xxhash import xxh3_64

from propensity.llm.blocks import (
    Batches,
    lengths_to_offsets,
    pack_segments,
    unpack_segments,
)
from propensity.llm.bloom import get_shard_ids

_KEYS_PER_PARCEL, _BLOCKS_PER_PARCEL = 1 << 20, 64

# The `kind` of context rows, which pass through the shard lookup unchanged.
_CONTEXT_KIND = -1

_COLUMNS = ["kind", "shard", "parcel", "content"]
_SCHEMA = "kind long, shard long, parcel long, content binary"

# A block's state (arrays and built-in types only) and its lookup keys for each store.
PreparedBlock = tuple[Any, Sequence[np.ndarray]]


class StoreSpec(NamedTuple):
    """A store's key dtype (keys are truncated to it), value dtype, and function for reading values from a shard."""

    key_type: type
    value_type: type
    read: Callable[[bytes, np.ndarray], np.ndarray]


def group_by_shard(
    n_shards: int, keys: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray | pa.Array]:
    """Return the shard ids and each of ``arrays`` packed into one segment per shard. Keys must be ordered by shard."""
    shards = get_shard_ids(keys, n_shards)
    offsets = (
        np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        if len(keys)
        else np.zeros(1, np.intp)
    )
    return [
        shards[offsets[:-1]],
        *[pack_segments(values, offsets) for values in arrays],
    ]


class ShardedStores(NamedTuple):
    """Shard ``content`` keyed by ``kind`` (an index into ``stores``) and ``shard``. Missing shards are empty."""

    contents: DataFrame
    stores: Sequence[StoreSpec]
    n_shards: int

    def look_up(
        self,
        rows: DataFrame,
        prepare: Callable[[Batches], Iterable[PreparedBlock]],
        finalize: Callable[[Any, Sequence[np.ndarray]], pa.RecordBatch],
        schema: str,
        n_salts: int = 1,
    ) -> DataFrame:
        """Look up the keys of each prepared block, then call ``finalize`` with the block's state and the values.

        A retried task must receive its rows in the same order. Each shard is replicated ``n_salts`` times to spread
        its requests across tasks.
        """
        stores, n_shards = self.stores, self.n_shards

        def send_requests(batches: Batches) -> Batches:
            return (
                batch
                for blocks in _batch_blocks(prepare(batches))
                for batch in _build_requests(blocks, stores, n_shards)
            )

        def process_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from (
                finalize(*block)
                for block in _assemble_responses(pa.Table.from_batches(batches), stores)
            )

        requests = rows.mapInArrow(send_requests, _SCHEMA).withColumn(
            "turn", pmod("parcel", lit(n_salts))
        )
        contents = self.contents.selectExpr(
            "kind", "shard", "content", f"explode(sequence(0L, {n_salts - 1})) AS turn"
        )
        partitioned = requests.unionByName(
            contents, allowMissingColumns=True
        ).repartition("kind", "shard", "turn")
        ordered = partitioned.sortWithinPartitions(
            "kind", "shard", asc_nulls_first("parcel")
        ).select(_COLUMNS)
        responses = ordered.mapInArrow(
            lambda batches: _serve_requests(batches, stores), _SCHEMA
        )
        return responses.groupBy("parcel").applyInArrow(process_responses, schema)


def _batch_blocks(blocks: Iterable[PreparedBlock]) -> Iterator[list[PreparedBlock]]:
    pending = []
    for block in blocks:
        pending.append(block)
        n_keys = sum(
            len(keys) for _, keys_by_store in pending for keys in keys_by_store
        )
        if len(pending) == _BLOCKS_PER_PARCEL or n_keys >= _KEYS_PER_PARCEL:
            yield pending
            pending = []
    if pending:
        yield pending


def _build_requests(
    blocks: Sequence[PreparedBlock], stores: Sequence[StoreSpec], n_shards: int
) -> Batches:
    """Yield the key and context rows of one request. Its id is a content hash, so it is stable across task retries."""
    (states, block_keys), hasher, routes, rows = zip(*blocks), xxh3_64(), [], []
    for kind, (store, keys_by_block) in enumerate(zip(stores, zip(*block_keys))):
        hasher.update(keys := np.concatenate(keys_by_block))
        _, first_idx, inverse_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        distance_to_first = (np.arange(len(keys)) - first_idx[inverse_idx]).astype(
            np.uint32
        )
        shards = get_shard_ids(keys := keys[distance_to_first == 0], n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        keys = keys[np.argsort(shards, kind="stable")]
        routes.append(
            (
                lengths_to_offsets(list(map(len, keys_by_block))),
                distance_to_first,
                shards,
            )
        )
        rows.append(
            (kind, *group_by_shard(n_shards, keys, keys.astype(store.key_type)))
        )
    hasher.update(context := zstandard.compress(pickle.dumps((states, routes)), 1))
    request_id = hasher.intdigest() >> 1
    for kind, shards, content in [*rows, (_CONTEXT_KIND, [request_id], [context])]:
        yield pa.record_batch(
            [
                np.full(len(shards), kind),
                shards,
                np.full(len(shards), request_id),
                content,
            ],
            _COLUMNS,
        )


def _serve_requests(batches: Batches, stores: Sequence[StoreSpec]) -> Batches:
    """Replace the keys in each request row with their values. A shard's content row must precede its requests."""
    shard_cache = {}
    for batch in filter(len, batches):
        shard_keys = np.column_stack(
            [batch["kind"].to_numpy(), batch["shard"].to_numpy()]
        )
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(shard_keys, axis=0).any(axis=1)) + 1,
                len(batch),
            ]
        ):
            rows = batch.slice(start, end - start)
            shard_key = tuple(shard_keys[start])
            if n_content_rows := rows["parcel"].null_count:
                shard_cache = {shard_key: rows["content"][0].as_py()}
                rows = rows.slice(n_content_rows)
            if shard_key[0] == _CONTEXT_KIND:
                yield rows
            elif len(rows):
                key_type, value_type, read = stores[shard_key[0]]
                values = read(
                    shard_cache.get(shard_key, b""),
                    unpack_segments(rows["content"], key_type),
                ).astype(value_type)
                offsets = (
                    lengths_to_offsets(pc.binary_length(rows["content"]).to_numpy())
                    // np.dtype(key_type).itemsize
                )
                yield rows.set_column(
                    _COLUMNS.index("content"), "content", pack_segments(values, offsets)
                )


def _assemble_responses(
    rows: pa.Table, stores: Sequence[StoreSpec]
) -> Iterator[PreparedBlock]:
    """Yield a request's blocks with values in place of their keys. Identical requests share an id and responses."""
    kinds, shards, contents = (
        rows.select(["kind", "shard", "content"]).to_pydict().values()
    )
    responses = sorted(dict(zip(zip(kinds, shards), contents)).items())
    for context in (
        content for kind, content in zip(kinds, contents) if kind == _CONTEXT_KIND
    ):
        (states, routes), values_by_store = (
            pickle.loads(zstandard.decompress(context)),
            [],
        )
        for kind, (store, (offsets, distance_to_first, shard_ids)) in enumerate(
            zip(stores, routes)
        ):
            values = np.empty(len(distance_to_first), store.value_type)
            first_idx = np.flatnonzero(distance_to_first == 0)
            payload = b"".join(
                content for shard_key, content in responses if shard_key[0] == kind
            )
            values[first_idx[np.argsort(shard_ids, kind="stable")]] = np.frombuffer(
                payload, store.value_type
            )
            values_by_store.append(
                np.split(
                    values[np.arange(len(values)) - distance_to_first], offsets[1:-1]
                )
            )
        yield from zip(states, zip(*values_by_store))
