"""Detect near duplicates: texts that share a MinHash bucket are candidates, verified on their full shingle sets.

Documents with identical shingle sets are collapsed to one representative. Buckets that are oversized because of
boilerplate are split by prefix filtering on their members' rarest shingles, which never separates two similar sets
(Bayardo et al., "Scaling up all pairs similarity search", 2007). No bucket is capped and no candidate is skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct

from propensity.llm.blocks import Batches, to_utf8_bytes, iter_text_blocks
from propensity.llm.components import connected_components
from propensity.llm.minhash import MinHash
from propensity.llm.tables import (
    WORD_PATTERN,
    with_join_hint,
    filter_kept_rows,
    select_texts,
    with_group_totals,
)
from propensity.llm.tiles import find_verified_links
from propensity.runtime import checkpoint_dataframe

BLOCK_DOCS = 512

# Only the most frequent shingles are ranked by count. The rest are treated as equally rare, which does not affect recall.
MAX_RANKED_SHINGLES = 100_000


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are kept. The
    similarity threshold is inclusive. Null texts and texts without words match nothing. Rows with a null id also
    match nothing, and are kept with a null ``component_id``. Rows that share an id, whether or not they are
    duplicates, share their matches and are kept or dropped together.
    ``block_docs`` limits how many texts a task compares at once and affects only performance.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    signatures = checkpoint_dataframe(minhash.sign(docs))
    valid = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_matches = with_group_totals(
        valid.select("digest", "doc_id"), ["digest"], {"first": (F.min, "doc_id")}
    )
    representatives = valid.groupBy("digest").agg(
        F.min(struct("doc_id", "n_shingles", "buckets")).alias("first")
    )
    similar_pairs = _find_similar_pairs(
        docs, representatives.select("first.*"), minhash, block_docs
    )
    components = connected_components(
        exact_matches.select("doc_id", "first").union(similar_pairs)
    )
    return signatures.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns. Duplicate rows appear once."""
    return filter_kept_rows(docs, group_near_duplicates(docs, minhash), repeats=False)


def _find_similar_pairs(
    docs: DataFrame, signatures: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Find similar pairs among distinct shingle sets. Only texts that share a bucket are re-read and shuffled."""
    members = _find_shared_buckets(signatures)
    candidate_ids = with_join_hint(
        checkpoint_dataframe(members.select("doc_id").distinct())
    )
    texts = checkpoint_dataframe(
        select_texts(docs)
        .filter(col("text").rlike(WORD_PATTERN))
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct()
    )

    is_oversized = col("bucket_size") > block_docs
    oversized_members = (
        members.filter(is_oversized)
        .groupBy("doc_id")
        .agg(F.min("fewest").alias("fewest"))
    )
    oversized_members = checkpoint_dataframe(texts.join(oversized_members, "doc_id"))
    if oversized_members.count():
        members = members.filter(~is_oversized).union(
            _find_shared_buckets(_bucket_by_rarest_shingles(oversized_members, minhash))
        )
    return find_verified_links(members.drop("fewest"), texts, minhash, block_docs)


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with the ``bucket_size`` and minimum shingle count (``fewest``)."""

    def drop_singletons(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            same_bucket = np.diff(batch["bucket"].to_numpy()) == 0
            yield batch.filter(
                np.append(True, same_bucket) | np.append(same_bucket, True)
            )

    # Nearly all entries are singletons, which one sort filters out. Range partitioning avoids skew from large buckets.
    entries = signatures.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    ordered = entries.repartitionByRange("bucket", "doc_id").sortWithinPartitions(
        "bucket"
    )
    candidates = checkpoint_dataframe(
        ordered.mapInArrow(drop_singletons, entries.schema)
    )
    aggregations = {"bucket_size": (F.sum, lit(1)), "fewest": (F.min, "n_shingles")}
    return checkpoint_dataframe(
        with_group_totals(
            candidates, ["bucket"], aggregations, having="bucket_size > 1"
        )
    )


def _bucket_by_rarest_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Use each text's rarest shingles as its ``buckets``, taking enough that any two similar texts share a bucket."""

    def count_shingles(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            shingles = np.concatenate(
                [minhash.shingles(text) for text in to_utf8_bytes(block["text"])]
            )
            yield pa.record_batch(
                list(np.unique_counts(shingles.view(np.int64))), ["shingle", "n"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    most_frequent = (
        counts.filter("n > 2")
        .orderBy(desc("n"), "shingle")
        .limit(MAX_RANKED_SHINGLES)
        .toArrow()
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in most_frequent.sort_by("shingle")]
    )

    def select_prefix(text: bytes, min_other_size: int) -> dict:
        shingles, (frequent_shingles, frequencies) = (
            np.sort(minhash.shingles(text).view(np.int64)),
            broadcast_counts.value,
        )
        prefix_length = (
            len(shingles) - minhash.least_overlap(len(shingles), min_other_size) + 1
        )
        if len(frequent_shingles):
            idx = np.minimum(
                np.searchsorted(frequent_shingles, shingles), len(frequent_shingles) - 1
            )
            shingles = shingles[
                np.argsort(
                    frequencies[idx] * (frequent_shingles[idx] == shingles),
                    kind="stable",
                )
            ]
        return {
            "n_shingles": len(shingles),
            "buckets": shingles[: max(prefix_length, 0)],
        }

    def assign_buckets(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            prefixes = list(
                map(
                    select_prefix,
                    to_utf8_bytes(block["text"]),
                    block["fewest"].to_pylist(),
                )
            )
            yield pa.RecordBatch.from_pylist(prefixes).add_column(
                0, "doc_id", block["doc_id"]
            )

    return checkpoint_dataframe(
        docs.mapInArrow(
            assign_buckets, "doc_id long, n_shingles long, buckets array<long>"
        )
    )
