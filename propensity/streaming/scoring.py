"""Streaming inference that scores incoming sessions and flags likely buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from propensity.models.linear import SCORED, LinearModel
from propensity.operators.thresholds import predict_positive
from propensity.schema import SESSIONS
from propensity.sources.folders import Folder, resolve_output_folder
from propensity.sources.tables import read_linear_models
from propensity.streaming.feeds import start_stream, read_table_stream

# Default stored model for scoring incoming sessions, and the decision threshold tuned for it.
DEFAULT_MODEL = "sparse_net"
DEFAULT_THRESHOLD = 0.1291

_SCHEMA = (
    "session_id bigint, shop_id bigint, score double, prediction int, status string"
)


def start_scoring(
    sessions_df: DataFrame,
    model: LinearModel,
    threshold: float,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stateless query that scores incoming sessions and appends each to ``scores`` exactly once.

    The table is partitioned by ``status``, so unscorable sessions are quarantined in one partition per reason.
    """
    folder = Folder(sessions_df.sparkSession, output)
    scored_df = model.score(sessions_df, SESSIONS).withColumn(
        "prediction", predict_positive(threshold).cast("int")
    )
    output_df = scored_df.select(
        SESSIONS.id, "shop_id", "score", "prediction", "status"
    )
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", folder.path("scores"))
    )
    return start_stream(writer, folder, trigger_interval)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows committed by ``start_scoring``, including unscorable sessions."""
    return spark.read.schema(_SCHEMA).parquet(Folder(spark, output).path("scores"))


def stream_score_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_name: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Incrementally score the sessions not yet written to ``output`` and return all scores to date."""
    models = read_linear_models(spark, source)
    if model_name not in models:
        raise ValueError(f"there is no stored model named {model_name!r}")
    folder = resolve_output_folder(spark, output, "stream_score_sessions")
    sessions_df = read_table_stream(spark, source, "web_sessions", folder)
    start_scoring(
        sessions_df, models[model_name], threshold, folder.root
    ).awaitTermination()
    return (
        read_scores(spark, folder.root).filter(col("status") == SCORED).drop("status")
    )
