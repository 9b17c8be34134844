"""Repeated aggregation passes over cached rows, each summing fixed-size arrays.

Model fitting needs sums that are hard to express as SQL aggregates: thousands of gradients, cross-product
matrices or histograms at once. Each task reduces its rows to one set of partial sums with NumPy, and
Spark merges them by tree aggregation. Shuffle volume depends on the model size, never on the row count
or on data skew.
"""

import logging
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from propensity.runtime import cached

log = logging.getLogger(__name__)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SparseSum:
    """A sparse array with ``width`` columns on its last axis, stored as ``pieces`` of (distinct columns, values).

    Its size scales with the number of columns a task has seen. It is densified before being passed to the finaliser.
    """

    width: int
    pieces: tuple[tuple[np.ndarray, np.ndarray], ...]
    n_held: int

    @classmethod
    def of(cls, values: np.ndarray, columns: np.ndarray, width: int) -> "SparseSum":
        """Create an array with ``values`` in the given distinct ``columns`` and zeros elsewhere."""
        return cls(width, ((columns, values),), len(columns))

    def __add__(self, other: "SparseSum") -> "SparseSum":
        combined = SparseSum(
            self.width, self.pieces + other.pieces, self.n_held + other.n_held
        )
        # Compact only once the stored size has doubled, so the amortised cost is proportional to the data added.
        if combined.n_held < 2 * len(self.pieces[0][0]):
            return combined
        distinct_columns = np.unique(
            np.concatenate([columns for columns, _ in combined.pieces])
        )
        return SparseSum.of(
            combined._at(distinct_columns), distinct_columns, self.width
        )

    def to_array(self) -> np.ndarray:
        """Convert to a dense array."""
        return np.ascontiguousarray(self._at(np.arange(self.width)))

    def _at(self, output_columns: np.ndarray) -> np.ndarray:
        total = np.zeros((len(output_columns), *self.pieces[0][1].T.shape[1:]))
        for columns, values in self.pieces:
            total[np.searchsorted(output_columns, columns)] += values.T
        return total.T


# Partial aggregates merged with +: arrays are summed and lists are concatenated. The caller must bound total list size.
Sums = tuple[np.ndarray | SparseSum | list, ...]

# Maps a block of rows, given as one matrix, to keyed sums. Array shapes must be consistent for each key.
Summariser = Callable[[np.ndarray], Iterable[tuple[int, Sums]]]

# Reduces a key's fully merged sums to a small result to collect, made of arrays and built-in types.
Finaliser = Callable[[int, Sums], Any]

_SCHEMA = "key int, writer int, payload binary"
_BATCH_BYTES = 8 << 20

# Maximum number of upstream tasks whose partial sums are merged by a single task.
_FAN_IN = 64

# Partial sums are collected to the driver only if their total size across the remaining tasks is within this limit.
_MAX_COLLECTED_CELLS = 2_000_000


class NoRowsError(ValueError):
    """Raised when fitting a model on an empty table."""


class RowPasses:
    """Runs aggregation passes over a DataFrame whose columns are all numeric and non-null.

    ``unpack`` decodes the DataFrame's Arrow batches into batches of rows; ``count`` is the number of passes run so far.
    """

    def __init__(self, df: DataFrame, unpack: Callable[[Batches], Batches] = iter):
        self.count = 0
        self._df, self._unpack = df, unpack
        self._partitions = df.rdd.getNumPartitions()
        self.cores = df.sparkSession.sparkContext.defaultParallelism

    def thinned(self, step: int) -> "RowPasses":
        """Return a view over every ``step``-th row of each partition, with its own pass counter."""
        view, unpack = copy(self), self._unpack

        def subsample(batches: Batches) -> Batches:
            offset = 0
            for batch in unpack(batches):
                yield batch.take(np.arange(offset, len(batch), step))
                offset = (offset - len(batch)) % step

        view._unpack = subsample
        return view

    def map_blocks(
        self,
        func: Callable[[Iterator[np.ndarray]], Batches],
        block_rows: int,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition, passed as an iterator of matrices of up to ``block_rows`` rows."""
        unpack = self._unpack
        return self._df.mapInArrow(
            lambda batches: func(_iter_blocks(unpack(batches), block_rows)), schema
        )

    def run(
        self,
        summarise: Summariser,
        block_rows: int,
        finalise: Finaliser | None = None,
        keys: int = 1,
        cells: float = 0,
        combiners: Sequence[Callable] = (),
    ) -> dict[int, Any]:
        """Aggregate the output of ``summarise`` over all blocks and return the finalised result for each key.

        Keys range from 0 to ``keys - 1``, and ``cells`` is the approximate total element count of their arrays.
        Small sums are collected directly. Large ones are shuffled by key and finalised on the executors.
        ``combiners``, one per element of the sums tuple, override +. Empty input returns an empty result.
        """

        def summarise_partition(blocks: Iterator[np.ndarray]) -> Batches:
            return _encode(
                _to_portable(
                    _merge_sums(chain.from_iterable(map(summarise, blocks)), combiners)
                )
            )

        def merge(batches: Batches) -> Batches:
            return _encode(
                _to_portable(_merge_sums(_deserialise_payloads(batches), combiners))
            )

        def merge_and_finalise(batches: Batches) -> Batches:
            return _encode(
                _finalise_sums(
                    _merge_sums(_deserialise_payloads(batches), combiners), finalise
                )
            )

        self.count += 1
        log.debug(
            "pass %d over %d partitions for %d keys and %s cells",
            self.count,
            self._partitions,
            keys,
            cells,
        )
        partials_df, n_writers = (
            self.map_blocks(summarise_partition, block_rows, _SCHEMA),
            self._partitions,
        )
        while n_writers > _FAN_IN:
            n_writers = math.ceil(n_writers / _FAN_IN)
            partials_df = partials_df.repartitionById(n_writers, "writer").mapInArrow(
                merge, _SCHEMA
            )
        merge_on_driver = n_writers * cells <= _MAX_COLLECTED_CELLS and (
            finalise is None or keys <= _FAN_IN
        )
        if not merge_on_driver:
            partials_df = partials_df.repartitionById(
                min(keys, self.cores), "key"
            ).mapInArrow(merge_and_finalise, _SCHEMA)
        collected = [
            (key, pickle.loads(payload)) for key, _, payload in partials_df.collect()
        ]
        return dict(
            _finalise_sums(_merge_sums(collected, combiners), finalise)
            if merge_on_driver
            else collected
        )


@contextmanager
def cached_passes(df: DataFrame) -> Iterator[RowPasses]:
    """Cache ``df`` for repeated passes for the duration of the ``with`` block.

    Rows are stored as compressed Arrow batches to avoid repeating the per-value conversion on every pass.
    """

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch([[sink.getvalue().to_pybytes()]], ["packed"])

    def unpack(batches: Batches) -> Batches:
        for packed in (packed for batch in batches for packed in batch["packed"]):
            yield from pa.ipc.open_stream(
                packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )

    with cached(df.mapInArrow(pack, "packed binary")) as packed_df:
        yield RowPasses(packed_df, unpack)


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack non-null Arrow columns into a matrix of shape (rows, columns)."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


def _iter_blocks(batches: Batches, block_rows: int) -> Iterator[np.ndarray]:
    """Rechunk Arrow batches into matrices of ``block_rows`` rows; the last may be shorter."""
    pending: list[np.ndarray] = []
    for batch in batches:
        pending.append(to_matrix(batch.columns))
        if sum(map(len, pending)) > block_rows:
            matrix = np.concatenate(pending)
            *full_blocks, remainder = np.split(
                matrix, range(block_rows, len(matrix), block_rows)
            )
            pending = [remainder]
            yield from full_blocks
    if any(map(len, pending)):
        yield np.concatenate(pending)


def _is_integer_array(part: np.ndarray | list) -> bool:
    return isinstance(part, np.ndarray) and part.dtype.kind in "iu"


def _downcast_counts(part: np.ndarray | list) -> np.ndarray | list:
    """Downcast counts to the smallest dtype that fits, which makes sparse histograms several times smaller."""
    return (
        part.astype(np.min_scalar_type(part.max(initial=0)), copy=False)
        if _is_integer_array(part)
        else part
    )


def _upcast_counts(part: np.ndarray | list) -> np.ndarray | list:
    return part.astype(np.int64, copy=False) if _is_integer_array(part) else part


def _merge_sums(
    partials: Iterable[tuple[int, Sums]], combiners: Sequence[Callable]
) -> dict[int, Sums]:
    totals: dict[int, Sums] = {}
    for key, sums in partials:
        sums = tuple(
            SparseSum(**part) if isinstance(part, dict) else part for part in sums
        )
        if key in totals:
            merge_args = zip(combiners or repeat(operator.add), totals[key], sums)
            sums = tuple(
                combine(_upcast_counts(total), _upcast_counts(part))
                for combine, total, part in merge_args
            )
        totals[key] = tuple(map(_downcast_counts, sums))
    return totals


def _to_portable(totals: dict[int, Sums]) -> Iterator[tuple[int, tuple]]:
    """Convert sums to arrays and built-in types, so tasks can unpickle them without this package installed."""
    for key, sums in totals.items():
        yield key, tuple(
            vars(part) if isinstance(part, SparseSum) else part for part in sums
        )


def _finalise_sums(
    totals: dict[int, Sums], finalise: Finaliser | None
) -> Iterator[tuple[int, Any]]:
    for key, compact_sums in totals.items():
        sums = tuple(
            part.to_array() if isinstance(part, SparseSum) else _upcast_counts(part)
            for part in compact_sums
        )
        yield key, finalise(key, sums) if finalise else sums


def _encode(items: Iterable[tuple[int, Any]]) -> Batches:
    schema = pa.schema(
        {"key": pa.int32(), "writer": pa.int32(), "payload": pa.binary()}
    )
    partition_id = TaskContext.get().partitionId()
    pending = []
    pending_bytes = 0
    for key, value in items:
        payload = pickle.dumps(value)
        pending.append({"key": key, "writer": partition_id, "payload": payload})
        pending_bytes += len(payload)
        if pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def _deserialise_payloads(batches: Batches) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["payload"]):
            yield key, pickle.loads(payload.as_buffer())
