"""Reproducible shuffles, and splits and folds with exact sizes.

Rows are ordered by the MD5 digest of ``seed:purpose:id``, so the order depends only on the IDs and
not on the physical layout. Digests are uniformly distributed, so their leading bits define evenly
sized buckets. A split needs only the digests at its boundaries: once these are located from bucket
counts, membership is a plain column expression and the table itself is never shuffled.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import floor

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    conv,
    count,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
)

from propensity.functions.values import sql_name, sql_text
from propensity.runtime import cached, local_table, shuffle_width

DEFAULT_SEED = 123
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

_HASH_PREFIX_BITS = 60
_BITS_PER_PASS = 12
_MAX_BOUNDARY_BUCKET_ROWS = 10_000
_MAX_SHUFFLE_BITS = 20


@dataclass(frozen=True)
class _HashOrder:
    """A deterministic pseudo-random row order based on a salted hash of the ID."""

    id_column: str
    seed: int
    purpose: str

    def digest(self) -> Column:
        salt = sql_text(f"{self.seed}:{self.purpose}:")
        return expr(f"md5(concat({salt}, string({sql_name(self.id_column)})))")

    def head(self) -> Column:
        """Return the hash prefix: the leading bits of the digest as a long."""
        return conv(substring(self.digest(), 1, _HASH_PREFIX_BITS // 4), 16, 10).cast(
            "long"
        )

    def key(self) -> Column:
        return struct(self.digest().alias("digest"), col(self.id_column).alias("id"))

    def is_after(self, boundary: Column | None) -> Column:
        return lit(True) if boundary is None else self.key() > boundary

    def borders(
        self, df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
    ) -> list[Column | None]:
        """Return the sort keys at the 1-based ranks given by ``get_ranks(row_count)``, or None for rank 0.

        Each pass subdivides the buckets that contain a target rank by the next digest bits, until
        those buckets are small enough to collect. Three passes cover a hundred trillion rows.
        """
        bits = _BITS_PER_PASS
        bucket_sizes = self._bucket_sizes(df, bits)
        target_ranks = get_ranks(sum(bucket_sizes.values()))
        locations = {
            rank: _locate_sub_bucket(bucket_sizes, 0, rank)
            for rank in target_ranks
            if rank > 0
        }
        while True:
            buckets = sorted({bucket for bucket, _ in locations.values()})
            candidates_df = df.filter(self._bucket(bits).isin(buckets))
            if all(
                bucket_sizes[bucket] <= _MAX_BOUNDARY_BUCKET_ROWS for bucket in buckets
            ):
                break
            if bits == _HASH_PREFIX_BITS:
                raise ValueError(f"{self.id_column} is not unique")
            bits += _BITS_PER_PASS
            bucket_sizes = self._bucket_sizes(candidates_df, bits)
            locations = {
                rank: _locate_sub_bucket(bucket_sizes, *location)
                for rank, location in locations.items()
            }

        rows = sorted(candidates_df.select(self._bucket(bits), self.key()).collect())
        key_type = candidates_df.select(self.key()).schema[0].dataType

        def get_key_at(bucket: int, rank: int) -> Column:
            digest, row_id = rows[bisect_left(rows, (bucket,)) + rank - 1][1]
            return struct(lit(digest), lit(row_id)).cast(key_type)

        return [
            get_key_at(*locations[rank]) if rank > 0 else None for rank in target_ranks
        ]

    def _bucket(self, bits: int) -> Column:
        return shiftright(self.head(), _HASH_PREFIX_BITS - bits)

    def _bucket_sizes(self, df: DataFrame, bits: int) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(bits)).count().collect())

    def bucketed(self, df: DataFrame) -> tuple[DataFrame, list[Row]]:
        """Add ``_head`` and ``_bucket``, and collect each bucket's size and minimum hash prefix in bucket order.

        There are about sixteen buckets per shuffle partition, regardless of table size.
        """
        bits = min(shuffle_width(df.sparkSession).bit_length() + 3, _MAX_SHUFFLE_BITS)
        bucketed_df = df.withColumn("_head", self.head()).withColumn(
            "_bucket", shiftright("_head", _HASH_PREFIX_BITS - bits)
        )
        bucket_stats_df = bucketed_df.groupBy(col("_bucket").alias("number")).agg(
            count("*").alias("size"), F.min("_head").alias("head")
        )
        return bucketed_df, sorted(bucket_stats_df.collect())


def _locate_sub_bucket(
    bucket_sizes: dict[int, int], parent: int, rank: int
) -> tuple[int, int]:
    """Map a rank within the ``parent`` bucket to its sub-bucket and the rank within that sub-bucket."""
    children = sorted(
        bucket for bucket in bucket_sizes if bucket >> _BITS_PER_PASS == parent
    )
    offsets = [0, *accumulate(bucket_sizes[bucket] for bucket in children)]
    index = bisect_left(offsets, rank) - 1
    return children[index], rank - offsets[index]


def _make_fraction_cutoff(fraction: float) -> Callable[[int], list[int]]:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {fraction}")
    return lambda n: [floor(Fraction(str(fraction)) * n)]


def shuffle(df: DataFrame, id_column: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``row_no``, the row's 1-based position in a reproducible random order."""
    order = _HashOrder(id_column, seed, "shuffle")
    bucketed_df, buckets = order.bucketed(df)
    offsets = accumulate((bucket.size for bucket in buckets), initial=0)
    offsets_df = local_table(
        df.sparkSession,
        zip((b.number for b in buckets), offsets),
        "_bucket long, _start long",
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_bucket").orderBy("_head", order.digest(), id_column)
    )
    return bucketed_df.join(broadcast(offsets_df), "_bucket").select(
        *df.columns, (col("_start") + rank_in_bucket).alias("row_no")
    )


def with_successor(
    df: DataFrame, id_column: str, columns: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``successor``, a struct of the next row's ``columns`` in shuffle order; the last row wraps to the first.

    The first row of each bucket is replicated to the end of the previous bucket, so a window
    partitioned by bucket finds every successor.
    """
    order = _HashOrder(id_column, seed, "shuffle")
    bucketed_df, buckets = order.bucketed(df)
    replica_targets = [
        (bucket.head, buckets[index - 1].number) for index, bucket in enumerate(buckets)
    ]
    replica_targets_df = local_table(
        df.sparkSession, replica_targets, "_head long, _host long"
    )
    replicated_df = bucketed_df.join(
        broadcast(replica_targets_df), "_head", "left"
    ).select(
        *df.columns,
        "_head",
        posexplode(array("_bucket", "_host")).alias("_guest", "_bucket"),
    )
    window = Window.partitionBy("_bucket").orderBy(
        "_guest", "_head", order.digest(), id_column
    )
    successors_df = replicated_df.filter("_bucket IS NOT NULL").withColumn(
        "successor", lead(struct(*columns)).over(window)
    )
    return successors_df.filter("_guest = 0").select(*df.columns, "successor")


def split_column(
    df: DataFrame,
    id_column: str,
    train_val_fraction: float = 0.8,
    val_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return an expression that assigns each row of ``df`` to the train, validation or test split.

    Of ``n`` rows, all but ``m = floor(train_val_fraction * n)`` go to test, and ``floor(val_fraction * m)``
    of the rest go to validation. With ``val_fraction=0`` this is a plain train/test split.
    """
    test_order = _HashOrder(id_column, seed, "test")
    validation_order = _HashOrder(id_column, seed, "val")
    with cached(df.select(id_column)) as ids_df:
        is_test = test_order.is_after(
            *test_order.borders(ids_df, _make_fraction_cutoff(train_val_fraction))
        )
        is_train = validation_order.is_after(
            *validation_order.borders(
                ids_df.filter(~is_test), _make_fraction_cutoff(val_fraction)
            )
        )
    return when(is_test, TEST).when(is_train, TRAIN).otherwise(VALIDATION)


def fold_column(
    df: DataFrame, id_column: str, n_folds: int = 10, seed: int = DEFAULT_SEED
) -> Column:
    """Return an expression that assigns the shuffled rows of ``df`` to contiguous folds numbered from 1.

    The row at rank ``r`` of ``n`` gets fold ``max(1, ceil((r - 1) * n_folds / (n - 1)))``.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    order = _HashOrder(id_column, seed, "shuffle")
    boundaries = order.borders(
        df, lambda n: [fold * (n - 1) // n_folds + 1 for fold in range(1, n_folds)]
    )
    if boundaries[0] is None:
        return lit(1)

    def assign_fold(key: Column) -> Column:
        return 1 + size(F.filter(array(*boundaries), lambda boundary: key > boundary))

    # Binding the key to a lambda variable computes the digest once rather than once per boundary.
    return transform(array(order.key()), assign_fold)[0]
