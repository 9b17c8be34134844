"""Bucket documents by id, so that a chain of filters shuffles the texts only once.

When joining a bucketed table, Spark shuffles only the other side. However many documents a filter removes, only
their ids are shuffled, and the remaining rows are written back bucket by bucket. The files are plain Parquet.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from propensity.llm import tables
from propensity.runtime import shuffle_width
from propensity.sources.folders import Folder

BUCKET_BYTES = 64 << 20


@dataclass(frozen=True)
class IdBuckets:
    """A bucketing spec with ``count`` buckets, using the same hash of ``doc_id`` as Spark's joins."""

    count: int

    @classmethod
    def suited_to(
        cls, docs: DataFrame, n_bytes: int, bucket_bytes: int = BUCKET_BYTES
    ) -> Self | None:
        """Choose a bucketing spec for ``n_bytes`` of documents on disk, or None if an unbucketed table is better.

        Bucketing is skipped if all ids can be broadcast, if ``doc_id`` is not a long, or if a single id (including
        null) would overfill a bucket: Spark can split a skewed shuffle key across tasks, but not a bucket.
        """
        spark, n_rows = docs.sparkSession, docs.count()
        if (
            n_rows <= tables.MAX_BROADCAST_KEYS
            or docs.schema["doc_id"].dataType != LongType()
        ):
            return None
        # Spark preserves bucketing in a join only if there are at least as many buckets as shuffle partitions.
        target_buckets = max(math.ceil(n_bytes / bucket_bytes), shuffle_width(spark))
        n_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        (max_rows_per_id,) = docs.groupBy("doc_id").count().agg(F.max("count")).first()
        return (
            cls(n_buckets) if max_rows_per_id <= math.ceil(n_rows / n_buckets) else None
        )

    def deal(self, docs: DataFrame) -> DataFrame:
        """Repartition documents by ``doc_id`` into one partition per bucket."""
        return docs.repartition(self.count, "doc_id")

    def write(self, folder: Folder, name: str, docs: DataFrame) -> None:
        """Write documents from ``deal`` or a bucketed read to the table ``name``, without a shuffle."""
        with _temp_table_name(folder.spark) as temp_table:
            folder.writer(name, docs).format("parquet").bucketBy(
                self.count, "doc_id"
            ).saveAsTable(temp_table)

    def read(self, folder: Folder, name: str, schema: StructType) -> DataFrame:
        """Read a table saved by ``write`` in this or an earlier session, declaring its bucketing to Spark."""
        path = folder.path(name).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(folder.spark) as temp_table:
            bucket_spec = f"CLUSTERED BY (doc_id) INTO {self.count} BUCKETS"
            folder.spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{path}'"
            )
            return folder.spark.table(temp_table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing requires a catalog. The files remain after the drop."""
    table_name = f"documents_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
