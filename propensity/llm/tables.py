"""Column expressions and joins shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    from_json,
    getbit,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from propensity.runtime import checkpoint_dataframe, shuffle_width

MAX_BROADCAST_KEYS = 1_000_000
MAX_SPREAD_ROWS = 100_000

# Number of bits in a long, excluding the sign bit.
_SALTS_PER_MASK = 63

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash(*extra_cols: Column) -> Column:
    """Hash the text and ``extra_cols`` into ``text_hash``, which distinguishes rows with duplicate or null IDs."""
    return xxhash64(text_or_empty(), *extra_cols).alias("text_hash")


def row_key() -> Column:
    """Combine ``doc_id`` and ``text_hash`` into a null-safe join key."""
    return struct(col("doc_id").cast("long").alias("doc_id"), "text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small table with few input files across all cores; return any other table unchanged."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if len(docs.inputFiles()) >= n_cores or docs.count() > MAX_SPREAD_ROWS
        else docs.repartition(n_cores)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model parameters, embedded in the query plan as a single literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; referenced inside a lambda, it is recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    having: str = "true",
    salt_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only groups that satisfy ``having``. Keys must be non-null.

    Rows are salted so that skewed groups are distributed across all tasks. Each partial aggregate covers 63 salts
    and records the ones in use in a bitmask. Only these few partials are merged in a single task, and the totals are
    joined back only to the salts in use. ``rows`` is scanned twice.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_by), lit(shuffle_width(rows.sparkSession)))
    )
    partials = salted.groupBy(
        *keys, expr(f"_salt - _salt % {_SALTS_PER_MASK} AS _first_salt")
    ).agg(
        expr(f"bit_or(shiftleft(1L, int(_salt % {_SALTS_PER_MASK}))) AS _mask"),
        *[fn(value).alias(name) for name, (fn, value) in aggregates.items()],
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: fn(name).over(window) for name, (fn, _) in aggregates.items()}
    ).filter(having)
    exploded = merged.withColumn("_bit", explode(_set_bit_positions(col("_mask"))))
    per_salt = exploded.select(*keys, *aggregates, expr("_first_salt + _bit AS _salt"))
    return salted.join(per_salt, [*keys, "_salt"]).drop("_salt")


def _set_bit_positions(mask: Column) -> Column:
    """Return the positions of the set bits, with a fast path for the common single-bit case."""
    positions = F.filter(
        sequence(lit(0), lit(_SALTS_PER_MASK - 1)), lambda bit: getbit(mask, bit) == 1
    )
    return when(bit_count(mask) == 1, array(bit_count(mask - 1))).otherwise(positions)


def with_join_hint(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of distinct keys if it is small enough.

    Larger tables get a shuffle hash join hint, which avoids sorting the texts on the other side of the join.
    """
    return keys.hint(
        "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, *hash_cols: Column, repeats: bool = True
) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions``, with all their original columns.

    ``decisions`` must have ``doc_id``, ``text_hash(*hash_cols)`` and ``kept`` for every row. Kept rows with the same
    ID and hash are deduplicated to exactly one if only some of them are kept, or if ``repeats`` is false.

    Rows are dropped by ID alone where that is unambiguous, so documents stored in ``IdBuckets`` are not shuffled;
    only the IDs are. Texts are hashed only when null or duplicate IDs must be disambiguated.
    """
    decisions = checkpoint_dataframe(
        decisions.select(col("doc_id").cast("long"), "text_hash", "kept")
    )
    keep_all = every("kept") & (lit(repeats) | (count("*") == 1))

    def find_rejected_keys(df: DataFrame, key: Column) -> DataFrame:
        flags_by_key = df.groupBy(key.alias("key")).agg(
            bool_or("kept").alias("some"), keep_all.alias("all")
        )
        return checkpoint_dataframe(flags_by_key.filter(~col("all")).drop("all"))

    ids = find_rejected_keys(decisions, col("doc_id"))
    is_ambiguous = col("some") | col("key").isNull()
    drop_ids = with_join_hint(
        ids.filter(~is_ambiguous).select(col("key").alias("doc_id"))
    )
    ambiguous_ids = ids.filter(is_ambiguous)
    remaining = docs.join(
        drop_ids, docs["doc_id"].cast("long") == drop_ids["doc_id"], "left_anti"
    )
    if not ambiguous_ids.count():
        return remaining
    ambiguous_decisions = decisions.join(
        ambiguous_ids, col("doc_id").eqNullSafe(col("key")), "left_semi"
    )
    return _drop_rejected_rows(
        remaining, find_rejected_keys(ambiguous_decisions, row_key()), hash_cols
    )


def _drop_rejected_rows(
    docs: DataFrame, rejected_keys: DataFrame, hash_cols: Sequence[Column]
) -> DataFrame:
    """Drop rows whose ``row_key`` is in ``rejected_keys``, but keep one row for each key where ``some`` is true."""
    keyed = docs.select(
        "doc_id", text_hash(*hash_cols), struct("*").alias("row")
    ).select(row_key().alias("key"), "row")
    retained = keyed.join(with_join_hint(rejected_keys), "key", "left_anti")
    dedup_keys = rejected_keys.filter(col("some"))
    if not dedup_keys.isEmpty():
        retained = retained.union(
            keyed.join(with_join_hint(dedup_keys), "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return retained.select("row.*")
