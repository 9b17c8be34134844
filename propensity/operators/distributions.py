"""Aggregate tables for histograms, density curves, scatter plots and grouped box plots."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, exp, expr, lit, when

from propensity.functions.values import sql_double, sql_name, sql_text, explode_rows
from propensity.layout import Layout
from propensity.operators.cleaning import Caps, winsorize_upper
from propensity.operators.profiling import moments_of_counts
from propensity.operators.quantiles import SortedValues, unpivot_values, value_counts
from propensity.runtime import run_concurrently, local_table

# Bin widths are one of these times a power of ten.
_NICE_BIN_WIDTHS = (1, 2, 5)

# Silverman's rule of thumb: bandwidth = 0.9 * min(sd, interquartile range / 1.34) * n ** -0.2.
_BANDWIDTH_FACTOR = 0.9
_QUARTILE_RANGE_PER_SD = 1.34
_BANDWIDTH_POWER = -0.2

# Densities below the first threshold are reported as 0. Kernel contributions below the second are too small to
# affect a reported density, so each value's kernel only needs to be evaluated at nearby grid points.
_SMALLEST_DENSITY = 1e-12
_NEGLIGIBLE_KERNEL = 1e-30


def nice_bin_edges(low: float, high: float, n: int) -> list[float]:
    """Return round-number bin edges covering ``low`` to ``high``, with a bin count close to Sturges' rule."""
    if low == high:
        return [low, high]
    start = Fraction(repr(low))
    stop = Fraction(repr(high))
    target_width = (stop - start) / ((n - 1).bit_length() + 1)
    power = math.floor(
        math.log10(target_width.numerator) - math.log10(target_width.denominator)
    )
    widths = [
        step * Fraction(10) ** exponent
        for exponent in range(power - 1, power + 2)
        for step in _NICE_BIN_WIDTHS
    ]
    width = min(widths, key=lambda candidate: abs(candidate - target_width))
    return [
        float(multiple * width)
        for multiple in range(math.floor(start / width), math.ceil(stop / width) + 1)
    ]


def compute_histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins.

    Bins are right-closed, ``(lower, upper]``; the first bin also includes its lower edge.
    """
    return histograms_from_counts(unpivot_values(df, columns).withColumn("n", lit(1)))


def histograms_from_counts(values: DataFrame) -> DataFrame:
    """Like ``compute_histograms``, but from value counts, in which a value may appear in multiple rows."""
    spark = values.sparkSession
    extents = (
        values.groupBy("column_name")
        .agg(F.min("value"), F.max("value"), F.sum("n"))
        .collect()
    )
    edges = {name: nice_bin_edges(*extent) for name, *extent in extents}
    edges_df = local_table(
        spark, edges.items(), "column_name string, edges array<double>"
    )

    # Division only locates the nearest edge; an exact comparison with that edge then determines the bin.
    nearest_edge = (
        "coalesce(int(rint(try_divide(value - edges[0], edges[1] - edges[0]))), 0)"
    )
    counts = (
        values.join(broadcast(edges_df), "column_name")
        .withColumn("nearest", expr(f"least({nearest_edge}, size(edges) - 1)"))
        .groupBy(
            "column_name",
            expr("greatest(1, nearest + int(value > edges[nearest])) AS bin_no"),
        )
        .agg(F.sum("n").alias("n"))
    )
    bins = [
        (name, bin_no, *bounds)
        for name in edges
        for bin_no, bounds in enumerate(pairwise(edges[name]), 1)
    ]
    all_bins = local_table(
        spark,
        bins,
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    return all_bins.join(counts, ["column_name", "bin_no"], "left").fillna(0, ["n"])


def _kde_bandwidth(moments: Row, iqr: float) -> float:
    scale = (
        min(moments.sd, iqr / _QUARTILE_RANGE_PER_SD)
        or moments.sd
        or abs(moments.low)
        or 1.0
    )
    return _BANDWIDTH_FACTOR * scale * moments.n**_BANDWIDTH_POWER


def estimate_densities(
    df: DataFrame, columns: Sequence[str], label: str, n_points: int = 512
) -> DataFrame:
    """Estimate each column's Gaussian kernel density per class, on an evenly spaced grid shared by both classes.

    Kernels are summed over the exact distinct values, without binning. Classes with fewer than two values are excluded.
    """
    return densities_from_counts(value_counts(df, columns, [label]), label, n_points)


def densities_from_counts(
    counts: DataFrame, label: str, n_points: int = 512
) -> DataFrame:
    """Like ``estimate_densities``, but from value counts grouped by label."""
    spark = counts.sparkSession
    keys = ["column_name", label]
    values = SortedValues(
        counts.dropna(subset=label).withColumn(label, col(label).cast("boolean")), keys
    )
    class_moments, quartiles = run_concurrently(
        spark,
        moments_of_counts(values.counts, keys).collect,
        values.quantiles({"first": 0.25, "third": 0.75}).collect,
    )
    iqr_by_key = {row[:2]: row.third - row.first for row in quartiles}

    def compute_curve_params(row: Row) -> tuple:
        column_moments = [
            other for other in class_moments if other.column_name == row.column_name
        ]
        bandwidth = _kde_bandwidth(row, iqr_by_key[row[:2]])
        cutoff_radius = bandwidth * math.sqrt(
            2 * max(-math.log(_NEGLIGIBLE_KERNEL) - math.log(bandwidth), 0)
        )
        return (
            *row[:2],
            row.n,
            min(m.low for m in column_moments),
            max(m.high for m in column_moments),
            bandwidth,
            cutoff_radius,
        )

    schema = (
        f"column_name string, {sql_name(label)} boolean, size long, "
        "low double, high double, bandwidth double, reach double"
    )
    curves = local_table(
        spark, [compute_curve_params(row) for row in class_moments if row.n > 1], schema
    )
    curves = curves.withColumn("step", expr(f"(high - low) / {n_points - 1}"))
    x = expr(f"if(point_no = {n_points}, high, low + (point_no - 1) * step)")
    first_point = "int(greatest(1, 1 + floor(try_divide(value - reach - low, step))))"
    last_point = f"int(least({n_points}, 1 + ceil(least({n_points}, try_divide(value + reach - low, step)))))"

    z = (x - col("value")) / col("bandwidth")
    kernel_sums = (
        values.counts.join(broadcast(curves), keys)
        .withColumn("point_no", expr(f"explode(sequence({first_point}, {last_point}))"))
        .groupBy(*keys, "point_no")
        .agg(F.sum(col("n") * exp(-0.5 * z * z)).alias("kernels"))
    )
    density = col("kernels") / (col("size") * col("bandwidth") * math.sqrt(2 * math.pi))
    grid = curves.withColumn("point_no", expr(f"explode(sequence(1, {n_points}))"))
    return grid.join(kernel_sums, [*keys, "point_no"], "left").select(
        *keys,
        "point_no",
        x.alias("x"),
        "bandwidth",
        when(density >= _SMALLEST_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _numeric_axes(
    layout: Layout, pairs: Sequence[tuple[str, str]]
) -> list[tuple[tuple[str, str], str]]:
    return [
        (pair, name) for pair in pairs for name in pair if name not in layout.declared
    ]


def scatter_extents(layout: Layout, pairs: Sequence[tuple[str, str]]) -> Column:
    """Return an aggregate expression for the minimum and maximum of each numeric axis of ``scatter_counts``."""
    axes = _numeric_axes(layout, pairs)
    values = [
        when(layout.all_present(*pair, layout.label), col(name).cast("double"))
        for pair, name in axes
    ]
    return array(*[array(F.min(value), F.max(value)) for value in values])


def scatter_counts(
    df: DataFrame,
    layout: Layout,
    pairs: Sequence[tuple[str, str]],
    bins: int = 50,
    caps: Caps | None = None,
    found: Sequence | None = None,
) -> DataFrame:
    """Count labelled rows per class in the cells of a ``bins`` by ``bins`` grid for each pair of columns.

    A numeric axis uses equal-width bins over the pair's complete rows, after applying any ``caps``; a declared
    categorical axis uses the level's position. Empty cells are omitted. Pass precomputed ``scatter_extents`` as
    ``found`` to avoid an extra scan.
    """
    caps, present_sql = caps or {}, {
        pair: " AND ".join(map(layout.sql_is_present, pair)) for pair in pairs
    }
    labelled = winsorize_upper(df.dropna(subset=layout.label), list(caps), caps)
    found = found or df.agg(scatter_extents(layout, pairs)).first()[0]
    extents = {
        (pair, name): [min(bound or 0, caps.get(name, math.inf)) for bound in bounds]
        for (pair, name), bounds in zip(_numeric_axes(layout, pairs), found)
    }

    def build_bin_sql(pair: tuple[str, str], name: str) -> str:
        if name in layout.declared:
            levels = ", ".join(map(sql_text, layout.declared[name]))
            return f"int(array_position(array({levels}), {layout.sql_level(name)}))"
        low, high = extents[pair, name]
        if low == high:
            return "1"
        position = f"{bins} * ({sql_name(name)} - {sql_double(low)}) / {sql_double(high - low)}"
        return f"int(least({bins}, 1 + floor({position})))"

    cells = explode_rows(
        {
            "x_column": pair[0],
            "y_column": pair[1],
            "x_bin": expr(
                f"if({present_sql[pair]}, {build_bin_sql(pair, pair[0])}, NULL)"
            ),
            "y_bin": expr(
                f"if({present_sql[pair]}, {build_bin_sql(pair, pair[1])}, NULL)"
            ),
        }
        for pair in pairs
    )
    binned = labelled.select(cells, layout.label).filter("x_bin IS NOT NULL")
    return binned.groupBy(binned.columns).agg(count("*").alias("n"))


def grouped_box_stats(
    df: DataFrame, layout: Layout, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute box-plot statistics per level for each (numeric, categorical) column pair, in one scan."""
    keys = ["column_name", "group_column", "level"]
    unpivoted = explode_rows(
        {
            "column_name": name,
            "group_column": group,
            "level": layout.level(group),
            "value": when(layout.all_present(name, group), col(name).cast("double")),
        }
        for name, group in pairs
    )
    counts = (
        df.select(unpivoted)
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"))
    )
    return SortedValues(counts, keys).boxes()
