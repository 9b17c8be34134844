"""Row-level operations: filtering, unions, deduplication, upserts and joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from propensity.functions.values import is_finite
from propensity.runtime import checkpoint_dataframe

MAX_BROADCAST_GROUPS = 200_000
_MAX_SKEWED_GROUPS = 10_000


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, id_column: str, exclude: bool = False
) -> DataFrame:
    """Keep the rows whose ID is in ``ids_df``, or drop them if ``exclude`` is set.

    Null and duplicate IDs in ``ids_df`` have no effect. IDs are deduplicated before the join to avoid skew.
    """
    distinct_ids_df = ids_df.select(id_column).dropna().distinct()
    return df.join(distinct_ids_df, id_column, "left_anti" if exclude else "left_semi")


def union_with_origin(dfs_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. ``origin`` identifies the source; missing columns are null."""
    tagged_dfs = [
        df.select(lit(origin).alias("origin"), "*")
        for origin, df in dfs_by_origin.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def get_latest_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col`` and summing ``sum_cols`` over all versions.

    Rows are partially aggregated in each task, so a key with many versions does not cause skew.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *sum_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), version_col).alias("_latest"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    return latest_df.select(*key_cols, "_latest.*", *sum_cols).select(df.columns)


def upsert(target_df: DataFrame, changes_df: DataFrame, key_col: str) -> DataFrame:
    """Upsert one change per key into ``target_df``, adding ``change_kind``: ``inserted``, ``updated`` or ``kept``.

    A change overwrites every column it shares with the target, even where its value is null.
    """
    target = target_df.withColumn("_stored", lit(True))
    source = changes_df.select(key_col, struct(*changes_df.columns).alias("_change"))
    has_change = col("_change").isNotNull()

    def merge_column(name: str) -> Column:
        if name == key_col or name not in changes_df.columns:
            return col(name)
        return when(has_change, col("_change")[name]).otherwise(col(name)).alias(name)

    change_kind = (
        when(~has_change, "kept").when(col("_stored"), "updated").otherwise("inserted")
    )
    return target.join(source, key_col, "full").select(
        *map(merge_column, target_df.columns), change_kind.alias("change_kind")
    )


def get_extreme_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_column: str,
    extra_cols: Sequence[str] = (),
    largest: bool = False,
) -> DataFrame:
    """Return the row with the smallest (or largest) finite ``value_col`` per group, breaking ties by smallest ID.

    ``n_tied`` counts the group's rows with exactly that value, and ``n`` counts its rows with any finite value.
    """
    per_value_df = (
        df.filter(is_finite(value_col))
        .groupBy(*group_cols, value_col)
        .agg(
            F.min(id_column).alias(id_column),
            *[min_by(name, id_column).alias(name) for name in extra_cols],
            count("*").alias("n_tied"),
        )
    )
    extreme_row = (max_by if largest else min_by)(
        struct(value_col, id_column, *extra_cols, "n_tied"), value_col
    )
    return (
        per_value_df.groupBy(*group_cols)
        .agg(extreme_row.alias("_best"), F.sum("n_tied").alias("n"))
        .select(*group_cols, "_best.*", "n")
    )


def get_top_rows(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``sort_keys``, with a 1-based ``place``. Each task emits at most ``n`` rows."""
    top_df = (
        df.select(struct(*sort_keys).alias("key"), struct(*df.columns).alias("row"))
        .orderBy("key")
        .limit(n)
    )
    ranked_df = top_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(key, row))))"
    )
    return ranked_df.selectExpr("pos + 1 AS place", "col.row.*")


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    group_cols: Sequence[str],
    size_col: str,
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join one row of statistics per group onto ``df`` without shuffling a large group into a single task.

    ``stats_df`` is broadcast if it has at most ``max_broadcast`` rows. Otherwise only the largest groups by its
    ``size_col`` are broadcast; the rest each hold a tiny fraction of the rows and use a shuffle join.
    """
    join_keys = list(group_cols)
    stats_df = checkpoint_dataframe(stats_df)
    if stats_df.count() <= max_broadcast:
        return df.join(broadcast(stats_df), join_keys, how)
    skewed_stats_df = stats_df.orderBy(desc(size_col), *join_keys).limit(
        min(max_broadcast, _MAX_SKEWED_GROUPS)
    )
    non_skewed_df = df.join(
        broadcast(skewed_stats_df.select(join_keys)), join_keys, "left_anti"
    )
    return df.join(broadcast(skewed_stats_df), join_keys).unionByName(
        non_skewed_df.join(stats_df, join_keys, how)
    )
