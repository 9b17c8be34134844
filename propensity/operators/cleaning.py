"""Missing-value counts, outlier capping, log transforms and case weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from propensity.functions.values import finite_or_null, is_finite, sql_name, sql_text
from propensity.layout import Layout
from propensity.operators.quantiles import SortedValues, approximate_quantiles

CAP_QUANTILE = 0.99

Caps = Mapping[str, float | None]


def count_missing(df: DataFrame, layout: Layout, columns: Sequence[str]) -> DataFrame:
    """Count missing values per column and by reason, with a ``total`` row summed over all columns."""
    counts = df.selectExpr(
        "count(*) AS n",
        *[
            f"count({sql_name(name)}) AS filled_{index}"
            for index, name in enumerate(columns)
        ],
        *[
            f"count_if({layout.sql_is_present(name)}) AS present_{index}"
            for index, name in enumerate(columns)
        ],
    )
    stack_args = ", ".join(
        f"{sql_text(name)}, {name in layout.measurements}, filled_{index}, present_{index}"
        for index, name in enumerate(columns)
    )
    per_column = counts.selectExpr(
        "n",
        f"stack({len(columns)}, {stack_args}) AS (name, is_number, filled, present)",
    )
    return (
        per_column.withColumn("column_name", explode(array("name", lit("total"))))
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_cells"),
            expr("sum(n - filled) AS n_null"),
            expr("sum(if(is_number, filled - present, 0)) AS n_not_finite"),
            expr("sum(if(is_number, 0, filled - present)) AS n_undeclared"),
            expr("sum(n - present) AS n_missing"),
        )
    )


def count_complete_rows(df: DataFrame, layout: Layout) -> dict[str, int]:
    """Count all rows, the complete rows usable for training, and the excluded rows."""
    total, complete = df.agg(count("*"), count_if(layout.complete())).first()
    return {"rows": total, "complete": complete, "left_out": total - complete}


def select_numeric(
    df: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the id, measurement and ``keep`` columns, excluding category codes; non-finite measurements become null."""
    return df.select(
        layout.id,
        *[finite_or_null(name).alias(name) for name in layout.measurements],
        *keep,
    )


def compute_exact_caps(values: SortedValues, quantile: float = CAP_QUANTILE) -> Caps:
    """Compute each column's exact ``quantile`` from the output of ``sort_column_values``."""
    return dict(
        values.quantiles({"cap": quantile}).select("column_name", "cap").collect()
    )


def compute_approximate_caps(
    df: DataFrame, columns: Sequence[str], quantile: float = CAP_QUANTILE
) -> Caps:
    """Approximate each column's ``quantile`` to within 0.1% rank error, in one scan without a shuffle."""
    return dict(
        approximate_quantiles(df, columns, [quantile])
        .select("column_name", get("quantiles", 0))
        .collect()
    )


def clip_upper(value: Column, cap: Column | float | None) -> Column:
    """Return ``value`` as a double, clipped to at most ``cap``. Nulls are preserved."""
    cap = lit(cap).cast("double")
    return when(value > cap, cap).otherwise(value)


def lookup_cap(caps: Caps) -> Column:
    """Return an expression that looks up the cap by ``column_name`` in a table of value counts."""
    cases = [when(col("column_name") == name, cap) for name, cap in caps.items()]
    return coalesce(*cases, lit(None).cast("double"))


def winsorize_upper(df: DataFrame, columns: Sequence[str], caps: Caps) -> DataFrame:
    """Cap the upper tail of each column. No rows are dropped, and missing values become null."""
    return df.withColumns(
        {name: clip_upper(finite_or_null(name), caps.get(name)) for name in columns}
    )


def count_capped_values(values: SortedValues, caps: Caps) -> DataFrame:
    """Return each column's ``cap`` and ``n_changed``, the number of values above it."""
    counts = values.counts.withColumn("cap", lookup_cap(caps))
    return counts.groupBy("column_name", "cap").agg(
        expr("sum(if(value > cap, n, 0)) AS n_changed")
    )


def log_transform(
    df: DataFrame, input_col: str, output_col: str, drop_zeros: bool = False
) -> DataFrame:
    """Add the natural logarithm of a zero-inflated column, with null where it is undefined.

    By default this computes ``log(1 + x)``. With ``drop_zeros`` it computes ``log(x)`` and drops the rows
    where the value is zero or missing.
    """
    if drop_zeros:
        return df.filter(is_finite(input_col) & (col(input_col) != 0)).withColumn(
            output_col, log(input_col)
        )
    return df.withColumn(output_col, log1p(finite_or_null(input_col)))


def case_weight(layout: Layout, enabled: bool) -> Column | None:
    """Return the training weight column with invalid values set to 0, or None (unit weights) if disabled."""
    if not enabled:
        return None
    if layout.weight is None:
        raise ValueError(
            "case weights were asked for, but the layout names no weight column"
        )
    return greatest(finite_or_null(layout.weight).cast("double"), lit(0.0))


def summarise_class_balance(
    df: DataFrame, label: str, weightings: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count, total weight, minimum weight and weight share per weighting scheme and class.

    Rows with a null label, or a missing or negative weight, are excluded.
    """
    weight_map = create_map(
        *[item for name, weight in weightings.items() for item in (lit(name), weight)]
    )
    weighted = df.dropna(subset=label).select(
        label, explode(weight_map).alias("weighting", "weight")
    )
    class_stats = (
        weighted.filter(is_finite("weight") & (col("weight") >= 0))
        .groupBy("weighting", label)
        .agg(
            count("*").alias("n"),
            F.sum("weight").alias("total_weight"),
            F.min("weight").alias("min_weight"),
        )
    )
    overall_weight = F.sum("total_weight").over(Window.partitionBy("weighting"))
    return class_stats.withColumn(
        "weight_share", try_divide("total_weight", overall_weight)
    )


def find_low_weight_rows(
    df: DataFrame, weight_col: str, threshold: float = 0.1
) -> DataFrame:
    """Return the rows with a finite weight below ``threshold``; ``is_lightest`` flags those with the minimum."""
    low_weight_df = df.filter(is_finite(weight_col) & (col(weight_col) < threshold))
    (min_weight,) = low_weight_df.agg(F.min(weight_col)).first()
    return low_weight_df.withColumn("is_lightest", col(weight_col) == lit(min_weight))
