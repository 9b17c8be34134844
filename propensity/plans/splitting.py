"""Session filtering by ID list, random shuffling, holdout splits and fold assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from propensity.operators import sampling
from propensity.operators.encoding import count_features
from propensity.operators.holdout import SPLIT_COLUMN
from propensity.operators.profiling import class_prior
from propensity.operators.rows import filter_by_ids
from propensity.runtime import run_concurrently, local_table
from propensity.schema import SESSIONS
from propensity.sources.folders import resolve_output_folder
from propensity.sources.tables import read_complete_sessions, read_sessions, read_table

_OUTPUT_COLUMNS = ("session_id", "shop_id", "month_name", "revenue")


def sessions_in_lists(spark: SparkSession, source: str) -> DataFrame:
    """Return the sessions in each named ID list, deduplicating IDs within a list."""
    list_entries = (
        read_table(spark, source, "session_picks")
        .select("list_name", SESSIONS.id)
        .distinct()
    )
    return list_entries.join(read_sessions(spark, source), SESSIONS.id).select(
        "list_name", *_OUTPUT_COLUMNS
    )


def sessions_outside_list(
    spark: SparkSession, source: str, list_name: str = "holdout"
) -> DataFrame:
    """Return all sessions that are not in the given ID list."""
    excluded_ids = read_table(spark, source, "session_picks").filter(
        col("list_name") == list_name
    )
    return filter_by_ids(
        read_sessions(spark, source), excluded_ids, SESSIONS.id, exclude=True
    ).select(*_OUTPUT_COLUMNS)


def shuffle_rows(
    spark: SparkSession, source: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Assign row numbers to all sessions in a reproducible random order."""
    return sampling.shuffle(
        read_sessions(spark, source).select(SESSIONS.id), SESSIONS.id, seed
    )


def holdout_split(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Split complete sessions 56/24/20 into train, validation and test, written as partitions of ``splits``."""
    complete_sessions = read_complete_sessions(spark, source)
    with_split = complete_sessions.withColumn(
        SPLIT_COLUMN, sampling.split_column(complete_sessions, SESSIONS.id, seed=seed)
    )
    return (
        resolve_output_folder(spark, output, "holdout_split")
        .write("splits", with_split, [SPLIT_COLUMN])
        .select(SESSIONS.id, SPLIT_COLUMN)
    )


def kfold_assign(
    spark: SparkSession, source: str, folds: int = 10, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Assign each complete session to a cross-validation fold."""
    complete_sessions = read_complete_sessions(spark, source)
    return complete_sessions.select(
        SESSIONS.id,
        sampling.fold_column(complete_sessions, SESSIONS.id, folds, seed).alias("fold"),
    )


def split_shape_prior(
    spark: SparkSession, source: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Report the row count, feature count and purchase rate of the train, validation and test sets."""
    sessions = read_sessions(spark, source)
    complete_sessions = sessions.filter(SESSIONS.complete())
    split_expr, n_features = run_concurrently(
        spark,
        lambda: sampling.split_column(complete_sessions, SESSIONS.id, seed=seed),
        lambda: count_features(sessions, SESSIONS),
    )
    split_names = local_table(spark, zip(sampling.SPLITS), f"{SPLIT_COLUMN} string")
    return split_names.join(
        class_prior(
            complete_sessions.withColumn(SPLIT_COLUMN, split_expr),
            SESSIONS,
            [SPLIT_COLUMN],
        ),
        SPLIT_COLUMN,
        "left",
    ).select(
        SPLIT_COLUMN,
        zeroifnull("n_rows").alias("n_rows"),
        lit(n_features).alias("n_features"),
        zeroifnull("n_positive").alias("n_purchases"),
        "prior",
    )
