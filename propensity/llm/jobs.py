"""Job entry points for a source folder's ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``).

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from propensity.llm.blocks import BLOCK_BYTES
from propensity.llm.byte_pairs import BytePairCodec
from propensity.llm.exact_duplicates import group_exact_duplicates
from propensity.llm.infilling import InfillingConfig
from propensity.llm.language import identify_languages, train_dictionaries
from propensity.llm.language_model import BloomLanguageModel
from propensity.llm.licenses import LicenseModel
from propensity.llm.lines import LineDedupRule, apply_bitmaps, build_keep_bitmaps
from propensity.llm.minhash import MinHash
from propensity.llm.near_duplicates import group_near_duplicates
from propensity.llm.packing import pack_documents
from propensity.llm.periodic_runs import PeriodicRunRule, find_runs
from propensity.llm.quality import apply_quality_rules
from propensity.llm.sharding import assign_shards
from propensity.llm.tables import repartition_if_small, select_texts
from propensity.llm.token_counts import count_tokens
from propensity.sources.tables import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BLOCK_BYTES``, unless the session already configures a limit.

    Spark's default batch holds tens of megabytes of text, and each task keeps several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BLOCK_BYTES)


def _read_documents(spark: SparkSession, source: str, spread: bool = True) -> DataFrame:
    limit_arrow_batch_size(spark)
    docs = read_table(spark, source, "documents")
    return repartition_if_small(docs) if spread else docs


def _in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _reorder_columns(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.select(
        *leading_cols,
        *[name for name in df.columns if name not in (*leading_cols, "text_hash")],
    )


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    limit: int = 2_048,
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those with more tokens than ``limit``."""
    counts = count_tokens(
        _read_documents(spark, source),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or from a host where most fail."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _reorder_columns(
        apply_quality_rules(_read_documents(spark, source)),
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, source, spread=False),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Classify every paragraph of every document, and report the licences whose notices are confirmed."""
    docs = _read_documents(spark, source)
    return LicenseModel.train(docs).scan(docs)


def language_guesses(spark: SparkSession, source: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    docs = _read_documents(spark, source)
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copies(spark: SparkSession, source: str, percent: int = 85) -> DataFrame:
    """Group near-duplicates with five-word shingle similarity of at least ``percent``; keep each group's lowest id."""
    return group_near_duplicates(_read_documents(spark, source), MinHash(percent)).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train an n-gram model on 90% of the documents and score all of them, alongside an exact unigram baseline."""
    docs = _read_documents(spark, source)
    is_held_out = _in_fold(0, 10)
    model = BloomLanguageModel.train(docs.filter(~is_held_out))
    scores = model.score(docs).withColumns(
        {"held_out": is_held_out, "train_tokens": lit(model.n_tokens).cast("long")}
    )
    return _reorder_columns(
        scores, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    )


def shard_places(
    spark: SparkSession, source: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by row count and stratifying by source.

    ``size`` is the text length in bytes plus one for a separator. ``law`` records the balancing strategy, here row
    count. Adding a shard under this strategy requires a full reassignment, so ``grown_shard`` is null.
    """
    texts = select_texts(_read_documents(spark, source, spread=False), "source")
    doc_stats = texts.selectExpr(
        "doc_id",
        "source",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
    )
    assignments = assign_shards(doc_stats, shards, seed).selectExpr(
        "*", "'rows' AS law", "int(NULL) AS grown_shard"
    )
    return _reorder_columns(
        assignments,
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    )


def byte_pair_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return its token count and digests of the ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return codec.round_trip(_read_documents(spark, source)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case; keep each group's highest id."""
    return group_exact_duplicates(_read_documents(spark, source)).drop("text_hash")


def shared_line_digests(
    spark: SparkSession, source: str, min_docs: int = 10, keep_first: bool = False
) -> DataFrame:
    """Drop lines shared by at least ``min_docs`` documents; return line counts and a digest of each cleaned text."""
    docs = _read_documents(spark, source)
    cleaned = apply_bitmaps(
        docs, build_keep_bitmaps(docs, LineDedupRule(min_docs, keep_first=keep_first))
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def looping_passages(
    spark: SparkSession, source: str, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Return each document's periodic runs (consecutively repeated spans) and its text with those runs removed."""
    return find_runs(
        _read_documents(spark, source), PeriodicRunRule(min_length, min_exponent)
    )


def infilling_digests(
    spark: SparkSession, source: str, seed: int = 42, unit: str = "token"
) -> DataFrame:
    """Apply fill-in-the-middle to half the documents; return split lengths and digests of output and restored text."""
    config = InfillingConfig(unit=unit, seed=seed)
    restored = config.restored(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return (
        config.rearrange(_read_documents(spark, source))
        .withColumns(digests)
        .drop("output")
    )
