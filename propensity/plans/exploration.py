"""Profiling jobs that compute the statistics for exploratory charts of the session table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log1p, when, zeroifnull

from propensity.functions.values import finite_or_null, explode_rows
from propensity.operators import cleaning, distributions, profiling, quantiles
from propensity.operators.cross_products import blocked_correlations
from propensity.operators.encoding import (
    Design,
    count_levels,
    build_level_table,
    number_levels,
)
from propensity.runtime import checkpoint_dataframe, local_table, shared_result
from propensity.schema import (
    LOG_TRANSFORM_COLUMN,
    LONG_TAILED_COLUMNS,
    SESSIONS,
    THRESHOLD_FLAGS,
)
from propensity.sources.folders import resolve_output_folder
from propensity.sources.tables import read_sessions

# Columns and column pairs plotted by each chart type.
HISTOGRAM_COLUMNS = (
    "administrative",
    "administrative_duration",
    "product_related",
    "product_related_duration",
    "special_day",
    "page_values",
)
DENSITY_COLUMNS = ("special_day", "product_related_duration", "product_related")
SCATTER_PAIRS = (
    ("product_related_duration", "product_related"),
    ("special_day", "product_related_duration"),
    ("informational_duration", "administrative_duration"),
    ("product_related_duration", "administrative_duration"),
    ("administrative_duration", "month_name"),
)
BOX_PAIRS = (
    ("administrative_duration", "operating_systems"),
    ("administrative_duration", "browser"),
    ("special_day", "month_name"),
)


def frequency_table(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions at each level of the categorical predictors."""
    return build_level_table(read_sessions(spark, source), SESSIONS)


def class_share_by_level(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of purchases and non-purchases within each level of each categorical predictor."""
    return profiling.class_shares(
        count_levels(read_sessions(spark, source), SESSIONS), SESSIONS
    )


def crosstab_weekend_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate weekend visits and purchases, with joint counts and marginal and conditional shares."""
    return profiling.crosstab(read_sessions(spark, source), "weekend", SESSIONS.label)


def mean_sd_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each numeric predictor per shop."""
    return profiling.mean_sd(
        read_sessions(spark, source), SESSIONS.numeric, ["shop_id"]
    )


def quantiles_exact(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact 75th and 99th percentiles of each numeric predictor, which guide flag thresholds and caps."""
    percentiles = (75, 99)
    values = quantiles.sort_column_values(
        read_sessions(spark, source), SESSIONS.numeric
    )
    quantiles_df = values.quantiles({f"p{pct}": pct / 100 for pct in percentiles})
    rows = explode_rows(
        {"pct": pct, "n": zeroifnull("n"), "quantile_value": col(f"p{pct}")}
        for pct in percentiles
    )
    column_names_df = local_table(spark, zip(SESSIONS.numeric), "column_name string")
    return column_names_df.join(quantiles_df, "column_name", "left").select(
        "column_name", rows
    )


def quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate every percentile of each numeric predictor in one scan, with a rank error of at most 0.1%."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    quantiles_df = quantiles.approximate_quantiles(
        read_sessions(spark, source), SESSIONS.numeric, probabilities
    )
    return quantiles_df.selectExpr(
        "*", f"explode(sequence(1, {len(probabilities)})) AS pct"
    ).selectExpr("column_name", "pct", "n", "quantiles[pct - 1] AS quantile_value")


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlations among the numeric predictors and the case weight."""
    return profiling.correlations(read_sessions(spark, source), SESSIONS.measurements)


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations among all model features, including one-hot indicators, and the label.

    Useful for detecting collinear features. Each pair uses all sessions in which both values are present.
    """
    sessions_df = read_sessions(spark, source)
    features_df = Design.fit(sessions_df, SESSIONS).feature_columns(
        sessions_df, SESSIONS.label
    )
    return blocked_correlations(features_df, features_df.columns, pairwise=True)


def _long_tail_caps(values: quantiles.SortedValues) -> cleaning.Caps:
    return {
        name: cap
        for name, cap in cleaning.compute_exact_caps(values).items()
        if name in LONG_TAILED_COLUMNS
    }


def _capped_histograms(
    values: quantiles.SortedValues, caps: cleaning.Caps
) -> DataFrame:
    counts_df = values.counts.filter(col("column_name").isin(*HISTOGRAM_COLUMNS))
    capped_value = cleaning.clip_upper(col("value"), cleaning.lookup_cap(caps))
    return distributions.histograms_from_counts(
        counts_df.withColumn("value", capped_value)
    )


def histogram_bins(spark: SparkSession, source: str) -> DataFrame:
    """Compute equal-width histograms with round bin edges for six predictors, after capping the long-tailed ones."""
    values = quantiles.sort_column_values(
        read_sessions(spark, source), HISTOGRAM_COLUMNS
    )
    return _capped_histograms(values, _long_tail_caps(values))


def density_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the densities of three predictors, separately for purchases and non-purchases."""
    return distributions.estimate_densities(
        read_sessions(spark, source), DENSITY_COLUMNS, SESSIONS.label
    )


def scatter_grid(spark: SparkSession, source: str) -> DataFrame:
    """Compute binned counts per class for five scatter plots, after capping the long-tailed columns."""
    sessions_df = read_sessions(spark, source)
    caps = _long_tail_caps(
        quantiles.sort_column_values(sessions_df, LONG_TAILED_COLUMNS)
    )
    return distributions.scatter_counts(sessions_df, SESSIONS, SCATTER_PAIRS, caps=caps)


def boxplot_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact box plot statistics for each numeric predictor."""
    return quantiles.sort_column_values(
        read_sessions(spark, source), SESSIONS.numeric
    ).boxes()


def boxplot_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics per category level for each numeric and categorical pair in ``BOX_PAIRS``."""
    return distributions.grouped_box_stats(
        read_sessions(spark, source), SESSIONS, BOX_PAIRS
    )


def boxplot_outliers_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Return the sessions whose time on product pages falls outside their shop's box plot whiskers."""
    sessions_df = read_sessions(spark, source).select(
        SESSIONS.id, "shop_id", "product_related_duration"
    )
    return quantiles.find_box_outliers(
        sessions_df, "product_related_duration", ["shop_id"]
    )


def capping_boxplots(spark: SparkSession, source: str) -> DataFrame:
    """Compare the box plots of the long-tailed columns before and after capping.

    Administrative duration is transformed with ``log1p``. Both stages are derived from the
    same value counts, so the table is scanned once.
    """
    values = quantiles.sort_column_values(
        read_sessions(spark, source), LONG_TAILED_COLUMNS
    )
    capped_value = cleaning.clip_upper(
        col("value"), cleaning.lookup_cap(cleaning.compute_exact_caps(values))
    )
    stages = explode_rows(
        [
            {"stage": "before", "staged": col("value")},
            {"stage": "after", "staged": capped_value},
        ]
    )
    is_log_column = col("column_name") == LOG_TRANSFORM_COLUMN
    counts_df = (
        values.counts.select("column_name", "n", stages)
        .groupBy(
            when(is_log_column, "log_duration")
            .otherwise(col("column_name"))
            .alias("series_name"),
            "stage",
            when(is_log_column, log1p("staged"))
            .otherwise(col("staged"))
            .alias("value"),
        )
        .agg(F.sum("n").alias("n"))
    )
    return quantiles.SortedValues(
        counts_df.dropna(subset="value"), ["series_name", "stage"]
    ).boxes()


def nonzero_duration_boxplot(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for log administrative duration, excluding zeros to remove the spike at zero."""
    log_df = cleaning.log_transform(
        read_sessions(spark, source),
        LOG_TRANSFORM_COLUMN,
        "log_duration",
        drop_zeros=True,
    )
    return quantiles.sort_column_values(log_df, ["log_duration"]).boxes()


def uncapped_histogram_bins(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of the uncapped values to show the full extent of the tails."""
    return distributions.compute_histograms(
        read_sessions(spark, source), HISTOGRAM_COLUMNS
    )


def uncapped_scatter_grid(spark: SparkSession, source: str) -> DataFrame:
    """Compute binned scatter plot counts of the uncapped values to show where the outliers lie."""
    return distributions.scatter_counts(
        read_sessions(spark, source), SESSIONS, SCATTER_PAIRS
    )


def flag_cut_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report each flag's threshold, its column's mean and upper quartile, and the purchase rates above and below it."""
    sessions_df = read_sessions(spark, source)
    columns = [column for column, _ in THRESHOLD_FLAGS.values()]
    flags = explode_rows(
        {
            "flag": name,
            "column_name": column,
            "cut": threshold,
            "value": finite_or_null(column).cast("double"),
        }
        for name, (column, threshold) in THRESHOLD_FLAGS.items()
    )
    agg_exprs = (
        "avg(value) AS mean",
        "avg(int(value > cut)) AS share_above",
        "avg(if(value > cut, label, NULL)) AS purchase_rate_above",
        "avg(if(value <= cut, label, NULL)) AS purchase_rate_below",
    )
    long_df = sessions_df.select(SESSIONS.outcome().alias("label"), flags)
    profile_df = long_df.groupBy("flag", "column_name", "cut").agg(
        *map(expr, agg_exprs)
    )
    return profile_df.join(
        quantiles.sort_column_values(sessions_df, columns).quantiles({"p75": 0.75}),
        "column_name",
    )


def explore_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the table for each exploratory chart and return a per-column summary.

    The sessions are scanned six times: once each for the value counts, level counts and extents, which feed seven
    tables, and once for each of the three bivariate tables. Each table blocks only on its own dependencies.
    """
    sessions_df = read_sessions(spark, source)
    label = SESSIONS.label
    column_name = col("column_name")
    extents_df = sessions_df.agg(
        count("*").alias("n_rows"),
        profiling.correlation_extents(SESSIONS.measurements).alias("spans"),
        distributions.scatter_extents(SESSIONS, SCATTER_PAIRS).alias("axes"),
    )
    get_counts_by_class = shared_result(
        lambda: checkpoint_dataframe(
            quantiles.value_counts(sessions_df, SESSIONS.measurements, [label])
        )
    )
    get_level_counts = shared_result(
        lambda: checkpoint_dataframe(
            count_levels(sessions_df, SESSIONS, (*SESSIONS.categorical, label))
        )
    )
    get_extents = shared_result(extents_df.first)

    @shared_result
    def get_sorted_values() -> quantiles.SortedValues:
        return quantiles.SortedValues(
            get_counts_by_class()
            .groupBy(column_name, "value")
            .agg(F.sum("n").alias("n")),
            ["column_name"],
        )

    get_caps = shared_result(lambda: _long_tail_caps(get_sorted_values()))

    def build_weekend_shares() -> DataFrame:
        shares_df = profiling.class_shares(
            get_level_counts().filter(column_name == "weekend"), SESSIONS
        )
        return shares_df.withColumn("weekend", col("level") == "1")

    def build_scatter_grid() -> DataFrame:
        return distributions.scatter_counts(
            sessions_df,
            SESSIONS,
            SCATTER_PAIRS,
            caps=get_caps(),
            found=get_extents().axes,
        )

    table_builders = {
        "column_summary": lambda: profiling.column_summary(
            SESSIONS, get_sorted_values(), get_level_counts(), get_extents().n_rows
        ),
        "frequency_table": lambda: number_levels(
            get_level_counts().filter(column_name != label), SESSIONS
        ),
        "class_share_by_level": lambda: profiling.class_shares(
            get_level_counts().filter(column_name != label), SESSIONS
        ),
        "crosstab_weekend_revenue": lambda: profiling.crosstab(
            build_weekend_shares(), "weekend", label, copies=col("n")
        ),
        "correlation_matrix": lambda: profiling.correlations(
            sessions_df, SESSIONS.measurements, get_extents().spans
        ),
        "density_by_class": lambda: distributions.densities_from_counts(
            get_counts_by_class()[column_name.isin(*DENSITY_COLUMNS)], label
        ),
        "histogram_bins": lambda: _capped_histograms(get_sorted_values(), get_caps()),
        "boxplot_stats": lambda: get_sorted_values()
        .boxes()
        .filter(column_name != SESSIONS.weight),
        "boxplot_by_group": lambda: distributions.grouped_box_stats(
            sessions_df, SESSIONS, BOX_PAIRS
        ),
        "scatter_grid": build_scatter_grid,
    }
    return resolve_output_folder(spark, output, "explore_sessions").write_all(
        table_builders
    )["column_summary"]
