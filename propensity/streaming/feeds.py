"""Helpers for reading Parquet tables as streams and starting checkpointed streaming queries."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from propensity.sources.folders import Folder
from propensity.sources.versions import VersionedTable

_MAX_FILES_PER_BATCH = 10_000
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    folder: Folder,
    num_batches: int = 3,
) -> DataFrame:
    """Read a source table as a stream, processing the existing data in about ``num_batches`` micro-batches.

    A table stored as a directory is read in place, and new files are picked up as they arrive. A single file
    cannot be split across micro-batches, so it is first repartitioned, once, into staging files under ``folder``.
    """
    table_path = Folder(spark, source).child(f"{table_name}.parquet")
    static_df = spark.read.parquet(table_path.root)
    if table_path.is_file():
        staging_table = VersionedTable(folder.child("inbox"))
        num_files = num_batches * math.ceil(
            static_df.rdd.getNumPartitions() / num_batches
        )
        table_path = Folder(
            spark,
            staging_table.path(
                staging_table.commit(
                    static_df.repartition(max(num_files, num_batches)), version=0
                )
            ),
        )
    num_existing_files = len(
        spark.read.schema(static_df.schema).parquet(table_path.root).inputFiles()
    )
    files_per_batch = min(
        max(num_existing_files // num_batches, 1), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(static_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Effectively disable the file age limit: late-arriving files may have an old modification time.
    return reader.option("maxFileAge", "36500d").parquet(table_path.root)


def start_stream(
    writer: DataStreamWriter, folder: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` so that it can resume after a restart.

    The query triggers every ``trigger_interval`` (such as "1 minute"). Without an interval, it processes all
    available data and stops. Unless the Spark session overrides these defaults, it uses one shuffle partition
    per core and the RocksDB state store, which allows state to exceed available memory.
    """
    spark = folder.spark
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _temporary_conf_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", folder.path("checkpoint"))
            .trigger(**trigger_options)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A streaming query retains the config it starts with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
