"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Filter stages preserve
the input schema, including extra columns, and empty input produces empty output at every stage. Texts are never
truncated, rows with a null id are evaluated on their text, and duplicate rows are kept until exact deduplication.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, crc32, xxhash64
from pyspark.sql.types import StructType

from propensity.llm.exact_duplicates import drop_exact_duplicates
from propensity.llm.id_buckets import IdBuckets
from propensity.llm.jobs import (
    PACKING_TOKENIZER,
    limit_arrow_batch_size,
    resolve_tokenizer_path,
)
from propensity.llm.language import drop_unidentified, train_dictionaries
from propensity.llm.minhash import MinHash
from propensity.llm.near_duplicates import drop_near_duplicates
from propensity.llm.packing import pack_documents
from propensity.llm.quality import drop_low_quality
from propensity.llm.tables import repartition_if_small
from propensity.runtime import build_session
from propensity.sources.folders import resolve_output_folder
from propensity.sources.progress import Progress
from propensity.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language dictionaries on the labelled documents and drop texts whose language cannot be identified.

    This drops null texts, texts without letters and ties between languages. If no document is labelled, all are kept.
    """
    limit_arrow_batch_size(spark)
    dictionaries = train_dictionaries(docs)
    return (
        drop_unidentified(repartition_if_small(docs), dictionaries)
        if dictionaries
        else docs
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive documents, and all documents from hosts that mostly fail the quality rules.

    Documents and hosts exactly at a threshold are kept.
    """
    return drop_low_quality(repartition_if_small(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(repartition_if_small(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster. Texts without words are always kept.

    Documents are linked at 80% or higher five-word shingle similarity. Rows with the same id and text collapse to one.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        repartition_if_small(docs), MinHash(percent=80, shingle_words=5)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with token ids and a checksum, into sequences of 1,024 tokens.

    A null or empty text yields only the end token, and duplicate rows are packed once per occurrence. Ties between
    documents or positions are broken deterministically, so the result does not depend on the input's physical layout.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes Parquet under its own name, in ``output`` or the shared scratch folder by default, and the next
    stage reads it back. A rerun with the same ``output`` skips completed stages unless the input files have changed.
    If the corpus has too many ids to broadcast, the first stage buckets it with ``IdBuckets`` so that later filters
    do not shuffle it again.
    """
    folder, docs = resolve_output_folder(spark, output, "corpus"), read_table(
        spark, sf_dir, "documents"
    )
    files = docs.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    progress = Progress(folder.child("progress")) if output else Progress()
    version, n_bytes = files.agg(
        bit_xor(xxhash64(*files.columns)), F.sum("file_size")
    ).first()
    buckets = IdBuckets.suited_to(docs, n_bytes or 0)

    def write_stage(name: str, stage: Callable, docs: DataFrame) -> dict:
        result = stage(spark, docs, sf_dir)
        layout = None if name == STAGES[-1][0] else buckets
        if layout:
            layout.write(
                folder, name, layout.deal(result) if name == STAGES[0][0] else result
            )
        else:
            folder.write(name, result)
        return {
            "schema": result.schema.jsonValue(),
            "buckets": layout and layout.count,
            "version": uuid.uuid4().hex,
        }

    def read_stage(name: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if metadata.get("buckets"):
            return IdBuckets(metadata["buckets"]).read(folder, name, schema)
        return spark.read.schema(schema).parquet(folder.path(name))

    for name, stage in STAGES:
        metadata = progress.within(name, version).once(
            "stored", partial(write_stage, name, stage, docs)
        )
        docs, version = read_stage(name, metadata), metadata["version"]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for each stage's table")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
