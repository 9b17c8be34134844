"""Session data quality checks, outlier handling and feature encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit

from propensity.functions.values import flag_above, finite_or_null
from propensity.models.linear import linear_models_from_table
from propensity.operators import cleaning
from propensity.operators.encoding import (
    Design,
    encode_levels,
    count_levels,
    build_level_table,
)
from propensity.operators.quantiles import sort_column_values
from propensity.operators.rows import get_extreme_rows
from propensity.schema import (
    LOG_TRANSFORM_COLUMN,
    LONG_TAILED_COLUMNS,
    SESSIONS,
    THRESHOLD_FLAGS,
)
from propensity.sources.folders import resolve_output_folder
from propensity.sources.tables import read_sessions, read_table


def missing_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in the session table, per column and in total."""
    columns = (*SESSIONS.predictors, SESSIONS.weight, SESSIONS.label)
    return cleaning.count_missing(read_sessions(spark, source), SESSIONS, columns)


def unknown_levels(spark: SparkSession, source: str) -> DataFrame:
    """Find categorical levels that appear in the sessions but are unknown to a saved linear model."""
    terms = read_table(spark, source, "linear_terms")
    model_names = lit(list(linear_models_from_table(terms))).cast("array<string>")
    levels = count_levels(read_sessions(spark, source), SESSIONS).withColumns(
        {
            "model_name": explode(model_names),
            "term": concat_ws("=", "column_name", "level"),
        }
    )
    return levels.join(terms, ["model_name", "term"], "left_anti").selectExpr(
        "model_name",
        "column_name",
        "level",
        "n AS n_sessions",
        "first_id AS first_session_id",
    )


def nonzero_duration_subset(spark: SparkSession, source: str) -> DataFrame:
    """Return the numeric columns and log duration of sessions with a nonzero administrative duration."""
    log_transformed = cleaning.log_transform(
        read_sessions(spark, source),
        LOG_TRANSFORM_COLUMN,
        "log_duration",
        drop_zeros=True,
    )
    return cleaning.select_numeric(log_transformed, SESSIONS, keep=["log_duration"])


def cap_and_flag_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cap the long-tailed columns at their exact 99th percentile, then add a log duration and two flags.

    Writes each column's cap and number of capped values to ``caps.json``.
    """
    sessions = read_sessions(spark, source)
    sorted_values = sort_column_values(sessions, LONG_TAILED_COLUMNS)
    caps = cleaning.compute_exact_caps(sorted_values)
    cap_stats = {
        name: {"cap": cap, "n_changed": n}
        for name, cap, n in cleaning.count_capped_values(sorted_values, caps).collect()
    }
    resolve_output_folder(spark, output, "cap_and_flag_sessions").report(
        "caps", **cap_stats
    )

    capped = cleaning.winsorize_upper(sessions, LONG_TAILED_COLUMNS, caps)
    flags = [flag_above(*rule).alias(name) for name, rule in THRESHOLD_FLAGS.items()]
    log_transformed = cleaning.log_transform(
        capped, LOG_TRANSFORM_COLUMN, "log_duration"
    )
    return log_transformed.select(
        SESSIONS.id, *LONG_TAILED_COLUMNS, "log_duration", *flags
    )


def winsorize_approx(spark: SparkSession, source: str) -> DataFrame:
    """Cap the long-tailed columns at their approximate 99th percentile, in two scans and without shuffling rows."""
    sessions = read_sessions(spark, source).select(SESSIONS.id, *LONG_TAILED_COLUMNS)
    return cleaning.winsorize_upper(
        sessions,
        LONG_TAILED_COLUMNS,
        cleaning.compute_approximate_caps(sessions, LONG_TAILED_COLUMNS),
    )


def encode_categoricals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ordinal-encode the categorical columns and cast booleans to 0/1.

    Saves the mapping as the ``levels`` table; pass it to ``encode_levels`` to encode other data consistently.
    """
    sessions = read_sessions(spark, source)
    level_table = resolve_output_folder(spark, output, "encode_categoricals").write(
        "levels", build_level_table(sessions, SESSIONS)
    )
    index_columns = [
        f"{name}_no" for name in SESSIONS.categorical if name not in SESSIONS.flags
    ]
    flags = [
        col(name).cast("int").alias(f"{name}_flag")
        for name in (*SESSIONS.flags, SESSIONS.label)
    ]
    encoded = encode_levels(sessions, SESSIONS, level_table).select(
        SESSIONS.id, *index_columns, *flags
    )
    return encoded.withColumnRenamed("month_name_no", "month_no")


def design_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the design matrix for complete sessions and write its feature names to ``feature_names.json``."""
    sessions = read_sessions(spark, source)
    design = Design.fit(sessions, SESSIONS)
    resolve_output_folder(spark, output, "design_matrix").write_note(
        "feature_names", design.names
    )
    return design.matrix(sessions.filter(SESSIONS.complete()))


def case_weights(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the class balance under unit weights and under the stored case weights."""
    weightings = {"unit": lit(1.0), "stored": col(SESSIONS.weight)}
    return cleaning.summarise_class_balance(
        read_sessions(spark, source), SESSIONS.label, weightings
    )


def low_weight_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions with a stored weight below 0.1, along with the features that usually explain it."""
    feature_columns = [
        finite_or_null(name).alias(name)
        for name in ("product_related", "product_related_duration", "exit_rates")
    ]
    outliers = cleaning.find_low_weight_rows(
        read_sessions(spark, source), SESSIONS.weight
    )
    return outliers.select(
        SESSIONS.id,
        "shop_id",
        SESSIONS.weight,
        *feature_columns,
        SESSIONS.label,
        "is_lightest",
    )


def lightest_session_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Return the session with the minimum case weight in each shop, along with the number of ties."""
    min_weight_rows = get_extreme_rows(
        read_sessions(spark, source),
        ["shop_id"],
        SESSIONS.weight,
        SESSIONS.id,
        [SESSIONS.label],
    )
    return min_weight_rows.withColumnsRenamed(
        {SESSIONS.weight: "min_weight", "n": "n_sessions"}
    )
