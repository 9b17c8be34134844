"""Exact duplicates by content-defined chunk recipes. Built from SQL functions only.

Texts are cut where their own content says so, and each distinct chunk gets an identifier. Two texts are equal
exactly if their *recipes*, the ordered lists of these identifiers, are. No text is shuffled whole: a task sends
each of its distinct chunks once, to be compared with the others of its fingerprint, and then only recipes move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.llm.tables import (
    filter_kept_rows,
    lower_ascii,
    text_hash,
    select_texts,
    with_group_totals,
)
from propensity.runtime import checkpoint_dataframe

MEAN_CHUNK_BYTES = 2_048
MAX_BROADCAST_BYTES = 8 << 20

# A stretch ends with a sentence or a line; a long one ends with a word, and an endless word is cut.
_SEGMENT_PATTERN = r"[^.\n]{0,128}[^.\n ]{0,128}(?s:.)?"

# Lower-cased text holds no capital, so one can mark the ends of chunks.
_CHUNK_DELIMITER = "X"


def split_into_chunks(lowered: Column, mean_bytes: int = MEAN_CHUNK_BYTES) -> Column:
    """Cut a text without the capitals A to Z into chunks of at most ``8 * mean_bytes`` characters.

    A chunk ends after a stretch whose hash says so, with a chance in proportion to the stretch's length. An edit
    therefore changes only the chunks near it.
    """

    def marked(stretch: Column) -> Column:
        ends_chunk = pmod(xxhash64(stretch), lit(mean_bytes)) < octet_length(stretch)
        return when(ends_chunk, concat(stretch, lit(_CHUNK_DELIMITER))).otherwise(
            stretch
        )

    text = array_join(
        transform(regexp_extract_all(lowered, lit(_SEGMENT_PATTERN), 0), marked), ""
    )
    return regexp_extract_all(
        text, lit(f"[^{_CHUNK_DELIMITER}]{{1,{8 * mean_bytes}}}"), 0
    )


def _number_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Number the different chunks that share a fingerprint: some hundreds in a hundred billion, at 64 bits."""
    spellings = (
        chunks.filter("chunk IS NOT NULL")
        .groupBy("fingerprint")
        .agg(collect_set("chunk").alias("chunks"))
    )
    numbered = posexplode(sort_array("chunks")).alias("variant", "chunk")
    clashes = checkpoint_dataframe(
        spellings.filter(F.size("chunks") > 1).select("fingerprint", numbered)
    )
    size = clashes.agg(F.sum(octet_length("chunk") + 64)).first()[0] or 0
    return broadcast(clashes) if size <= MAX_BROADCAST_BYTES else clashes


def build_chunk_recipes(
    docs: DataFrame, mean_bytes: int = MEAN_CHUNK_BYTES, fingerprint_bits: int = 64
) -> DataFrame:
    """Per distinct id and text: ``doc_id``, ``text_hash``, ``recipe``, ``text_sha256`` and its ``n_rows``.

    An identifier is a chunk's fingerprint and its number among the different chunks that have it, so a hash
    collision cannot make texts equal. ``text_sha256`` is a digest of the lower-cased text for use outside this job.
    """
    lowered = select_texts(docs, text_hash()).withColumn(
        "text", lower_ascii(col("text"))
    )
    placed = posexplode_outer(split_into_chunks(col("text"), mean_bytes)).alias(
        "position", "chunk"
    )
    chunks = lowered.withColumn("text_sha256", sha2("text", 256)).select(
        "doc_id", "text_hash", "text_sha256", placed
    )
    chunks = chunks.withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
    )
    identifier = struct("fingerprint", zeroifnull("variant").alias("variant"))
    steps = collect_set(
        when(
            col("position").isNotNull(),
            struct("position", identifier.alias("identifier")),
        )
    )
    return (
        chunks.join(_number_hash_collisions(chunks), ["fingerprint", "chunk"], "left")
        .groupBy("doc_id", "text_hash", "text_sha256")
        .agg(
            sort_array(steps)["identifier"].alias("recipe"),
            count_if(zeroifnull("position") == 0).alias("n_rows"),
        )
    )


def group_exact_duplicates(
    docs: DataFrame, mean_bytes: int = MEAN_CHUNK_BYTES, fingerprint_bits: int = 64
) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.

    Texts are equal if they are identical once A to Z are lower-cased; null equals empty. Of each group exactly one
    row is kept, even if rows repeat: one with the largest id, a null id being the smallest. Chunk size and
    fingerprint length change the cost and never the result.
    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    recipes = checkpoint_dataframe(
        build_chunk_recipes(docs, mean_bytes, fingerprint_bits)
    )
    identity = struct("doc_id", "text_hash")
    groups = with_group_totals(
        recipes,
        ["recipe"],
        {"keeper": (F.max, identity), "group_size": (F.sum, "n_rows")},
    )
    rows = groups.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    kept = (identity == col("keeper")) & (col("row_no") == 1)
    return rows.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        kept.alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The one row of each group of equal texts that ``group_copies`` keeps, with all its columns."""
    return filter_kept_rows(docs, group_exact_duplicates(docs))
