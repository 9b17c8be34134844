"""Stratified sharding: every contiguous range of a shard has the same source proportions as the whole corpus.

Each source is shuffled by a seeded hash, and its row ``r`` of ``n`` gets the fractional rank ``(r - phase) / n``.
Sorting by that rank interleaves the sources evenly, and the sorted rows are split into equal-sized shards. Both
rankings are range-partitioned, so even a very large source is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from propensity.operators.ranking import add_running_totals
from propensity.runtime import checkpoint_dataframe, shuffle_width


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns, replacing any with the same names.

    Shard sizes differ by at most one row. Rows are ordered by a hash of ``doc_id``, with duplicate or null IDs
    tie-broken by a hash of all columns, so the result is independent of the input partitioning. A null source is
    treated as its own source. Duplicate rows and identical texts each get their own slot, possibly in different
    shards. Empty input returns no rows.

    All columns of ``df`` are shuffled, so pass narrow rows; ``write_shards`` handles this for full documents.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = df.select(
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        xxhash64(lit(seed), to_json(struct("*"))).alias("tie"),
        struct("*").alias("row"),
        lit(1).alias("own"),
    )
    ranked = add_running_totals(
        checkpoint_dataframe(hashed), ["source"], ["draw", "tie"], ["own"]
    )
    # Use a separate phase per source; a shared phase would put all single-row sources in the same shard.
    phase = shiftrightunsigned(xxhash64(lit(seed), "source"), 32) / 2**32
    fractions = ranked.select(
        ((col("own_through") - phase) / col("own_total")).alias("fraction"),
        "source",
        "row",
    )
    indexed = add_running_totals(
        fractions.withColumn("place", lit(1)), [], ["fraction", "source"], ["place"]
    )
    shard_sql = f"(place_through - 1) * {n_shards} DIV place_total"
    start_sql = f"(({shard_sql}) * place_total + {n_shards - 1}) DIV {n_shards}"
    row = col("row").withField("shard", expr(f"int({shard_sql})"))
    return indexed.select(
        row.withField("slot", expr(f"place_through - 1 - {start_sql}")).alias("row")
    ).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the documents to a new Parquet table partitioned by shard, and return the written table.

    Reading a shard's files in name order yields its rows in slot order. Only keys are ranked; the texts are joined
    back afterwards.
    """
    join_key = unhex(sha2(to_json(struct("*")), 256)).alias("key")
    assignments = assign_shards(
        docs.select("doc_id", "source", join_key), n_shards, seed
    ).select("key", "shard", "slot")
    joined = assignments.join(
        docs.select(join_key, struct("*").alias("row")).dropDuplicates(["key"]), "key"
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    sharded = joined.select(row.alias("row")).select("row.*")
    sharded = sharded.repartitionByRange(
        max(n_shards, shuffle_width(docs.sparkSession)), "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
