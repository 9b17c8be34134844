"""Streaming daily aggregates over incoming sessions and logged scores.

There is no watermark, so late-arriving rows always count towards their event date. The aggregations keep
one state row per day, and each micro-batch publishes the results as a new version of a small table.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from propensity.functions import metrics
from propensity.functions.values import finite_or_null
from propensity.operators.profiling import sql_sample_sd
from propensity.operators.thresholds import (
    DEFAULT_THRESHOLD,
    HAS_VALID_SCORE_AND_LABEL,
    confusion_counts,
    predict_positive,
)
from propensity.schema import SESSIONS
from propensity.sources.folders import Folder, resolve_output_folder
from propensity.sources.versions import VersionedTable
from propensity.streaming.feeds import start_stream, read_table_stream


def _utc_date(df: DataFrame, name: str) -> Column:
    """Return the UTC date of a column, regardless of the Spark session time zone."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return date_from_unix_date(floor(unix_seconds(name) / 86_400))
    return col(name).cast("date")


def daily_profile(sessions_df: DataFrame) -> DataFrame:
    """Aggregate volume, missing data, class balance and page values per day from batch or streaming sessions."""
    dated_df = sessions_df.filter("ended_at IS NOT NULL").select(
        _utc_date(sessions_df, "ended_at").alias("end_date"),
        SESSIONS.scorable().alias("is_scorable"),
        SESSIONS.outcome().alias("label"),
        finite_or_null("page_values").alias("page_values"),
    )
    agg_exprs = (
        "count(*) AS n_sessions",
        "count(*) - count_if(is_scorable) AS n_unscorable",
        "count(label) AS n_labelled",
        "count_if(label = 1) AS n_purchases",
        "avg(label) AS purchase_share",
        "avg(page_values) AS mean_page_values",
        f"{sql_sample_sd('page_values')} AS sd_page_values",
    )
    return dated_df.groupBy("end_date").agg(*map(expr, agg_exprs))


def daily_metrics(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Compute confusion counts, error rate and F2 per model and day from batch or streaming logged scores.

    Duplicates can arrive at any time, so streaming deduplication keeps every ``score_id`` in the state store.
    """
    score_date = _utc_date(scores, "scored_at").alias("score_date")
    valid_df = scores.filter(HAS_VALID_SCORE_AND_LABEL).select(
        "score_id", "model_name", score_date, "score", "label"
    )
    counts_df = confusion_counts(
        valid_df.dropDuplicates(["score_id"]),
        predict_positive(threshold),
        ["model_name", "score_date"],
    )
    return counts_df.withColumns(
        {"error_rate": metrics.error_rate(), "f2": metrics.f_beta()}
    )


def start_publishing(
    aggregated_df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that commits the full aggregate as a new version of the ``daily`` table on each micro-batch."""
    existing_versions = VersionedTable(
        Folder(aggregated_df.sparkSession, output).child("daily")
    ).versions()
    version_counter = count(max(existing_versions, default=-1) + 1)

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        VersionedTable(Folder(batch_df.sparkSession, output).child("daily")).commit(
            batch_df, next(version_counter)
        )

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        publish_batch
    )
    return start_stream(
        writer, Folder(aggregated_df.sparkSession, output), trigger_interval
    )


def _publish_and_read(aggregated_df: DataFrame, folder: Folder) -> DataFrame:
    start_publishing(aggregated_df, folder.root).awaitTermination()
    return VersionedTable(folder.child("daily")).read()


def stream_daily_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily profile in ``output`` with unprocessed sessions and return it."""
    folder = resolve_output_folder(spark, output, "stream_daily_profile")
    return _publish_and_read(
        daily_profile(read_table_stream(spark, source, "web_sessions", folder)), folder
    )


def stream_daily_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily metrics in ``output`` with unprocessed scores and return them."""
    folder = resolve_output_folder(spark, output, "stream_daily_metrics")
    return _publish_and_read(
        daily_metrics(read_table_stream(spark, source, "model_scores", folder)), folder
    )
