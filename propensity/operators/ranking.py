"""Running totals and row numbers that scale to groups of any size.

A regular window sorts each group in a single task. Here rows are range-partitioned into *slices* by
group key and sort order, so a large group spans many slices while small groups share one. Windows
are evaluated within each slice, and only per-slice totals are combined across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from propensity.runtime import checkpoint_dataframe

SLICE_COLUMN = "_slice"

Order = Sequence[str | Column]


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition ``df`` and add a slice ID that is non-decreasing along ``order_by`` within a group.

    Rows that tie on ``group_cols`` and ``order_by`` land in the same slice, so aggregate duplicates
    first or end the ordering with a unique column. Range boundaries are resampled on every execution,
    so checkpoint the result before using it twice in a plan.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def slice_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by group and slice."""
    return Window.partitionBy(*group_cols, SLICE_COLUMN)


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def add_slice_offsets(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` into slices and add each slice's offsets within its group.

    For each integer column ``c`` in ``count_cols``, ``c_before`` and ``c_after`` are its sums over
    the group's preceding and following slices, and ``c_slice`` is its sum over the current slice. All
    three are null for a group that fits in one slice.
    """
    sliced_df = checkpoint_dataframe(assign_range_slices(df, group_cols, order_by))
    group_window = Window.partitionBy(*group_cols)
    offsets_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *[F.sum(c).alias(f"{c}_slice") for c in count_cols]
    )
    for c in count_cols:
        slice_sum_col = f"{c}_slice"
        before = sum_before(f"{c}_slice", group_window.orderBy(SLICE_COLUMN))
        offsets_df = offsets_df.withColumns(
            {
                f"{c}_before": before,
                f"{c}_after": F.sum(slice_sum_col).over(group_window)
                - before
                - col(slice_sum_col),
            }
        )

    # Only the first and last group in a slice can span other slices, so the filter keeps at most two rows
    # per shuffle partition regardless of the number of groups. A struct join key makes the join null-safe.
    join_key = struct(*group_cols, SLICE_COLUMN)
    offsets_df = offsets_df.withColumn("_width", count("*").over(group_window)).filter(
        "_width > 1"
    )
    offsets_df = offsets_df.withColumn("_span", join_key).drop(
        *group_cols, SLICE_COLUMN, "_width"
    )
    return (
        sliced_df.withColumn("_span", join_key)
        .join(broadcast(offsets_df), "_span", "left")
        .drop("_span")
    )


def running_totals_from_offsets(
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals from the output of ``add_slice_offsets``, or from a subset of complete slices."""
    full_window = (
        slice_window(group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {}
    for c in count_cols:
        before = zeroifnull(f"{c}_before")
        after = zeroifnull(f"{c}_after")
        total_exprs[f"{c}_through"] = before + F.sum(c).over(running_window)
        total_exprs[f"{c}_total"] = before + F.sum(c).over(full_window) + after
    return offsets_df.withColumns(total_exprs).drop(
        *[
            f"{c}_{suffix}"
            for c in count_cols
            for suffix in ("before", "slice", "after")
        ]
    )


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``c_through`` and the group total ``c_total`` for each count column ``c``."""
    return running_totals_from_offsets(
        add_slice_offsets(df, group_cols, order_by, count_cols),
        group_cols,
        order_by,
        count_cols,
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should have no ties."""
    totals_df = add_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_by, ["_row"]
    )
    return totals_df.select(*df.columns, col("_row_through").alias(output_col))
