"""Corpus term counts and per-document sums of precomputed term values."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    floor,
    length,
    lit,
    log2,
    pmod,
    struct,
    when,
)

from propensity.llm.blocks import (
    Batches,
    Terms,
    offsets_to_segment_ids,
    iter_text_blocks,
)
from propensity.llm.tables import text_hash, select_texts

MAX_BROADCAST_BYTES = 8 << 20

Splitter = Callable[[pa.Array], Terms]


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``term``, as bytes, and its count ``n``. Each task shuffles one row per distinct term."""

    def count_partition(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            terms = split(block["text"])
            yield pa.record_batch(
                {"term": terms.distinct, "n": np.bincount(terms.codes)}
            )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "term binary, n long")
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def _frequent_term_condition(term_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate that selects the most frequent terms whose rows together fit in ``max_bytes``."""
    freq_bucket = floor(8 * log2("n"))
    bucket_sizes = term_table.groupBy(freq_bucket).agg(
        F.sum(length("term") + 8 * len(term_table.columns) - 12)
    )
    for bucket, n_bytes in sorted(bucket_sizes.collect(), reverse=True):
        max_bytes -= n_bytes
        if max_bytes < 0:
            return freq_bucket > bucket
    return lit(True)


def sum_term_values(
    docs: DataFrame,
    split: Splitter,
    term_table: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each document's term frequencies to ``term_table`` and sum the frequency-weighted values.

    ``term_table`` is a materialized result of ``count_terms`` with additional numeric value columns; terms missing
    from it contribute nothing. Frequent terms, which would skew a shuffle, are broadcast and joined map-side.
    All other terms use a shuffle join.

    Returns one row per distinct ID and text: ``doc_id``, ``text_hash``, ``n_bytes``, ``n_terms``, the sum of each
    value column as a double, and ``n_rows``, the number of input rows it represents.
    """
    value_cols = [name for name in term_table.columns if name not in ("term", "n")]
    is_frequent = _frequent_term_condition(term_table, max_broadcast_bytes)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        term_table.filter(is_frequent).drop("n").toArrow().combine_chunks()
    )

    def join_frequent_terms(batches: Batches) -> Batches:
        """For each text, yield a summary row with a null term and partial sums, plus one row per rare term."""
        for block in iter_text_blocks(batches):
            terms = split(block["text"])
            pair_keys, term_freq = np.unique(
                offsets_to_segment_ids(terms.offsets) << 32 | terms.codes,
                return_counts=True,
            )
            row_idx = pair_keys >> 32
            term_code = pair_keys & 0xFFFFFFFF
            frequent_codes = (
                pc.index_in(frequent_bc.value["term"], terms.distinct)
                .fill_null(-1)
                .to_numpy()
            )
            lookup_idx = np.full(len(terms.distinct), -1)
            lookup_idx[frequent_codes[frequent_codes >= 0]] = np.flatnonzero(
                frequent_codes >= 0
            )
            lookup_idx = lookup_idx[term_code]
            is_hit, is_rare = lookup_idx >= 0, lookup_idx < 0

            keys = block.select(["doc_id", "text_hash"])
            totals = [
                pa.nulls(len(block), pa.binary()),
                np.diff(terms.offsets),
                pc.binary_length(block["text"]),
            ]
            for name in value_cols:
                weighted_values = (
                    term_freq[is_hit]
                    * frequent_bc.value[name].to_numpy()[lookup_idx[is_hit]]
                )
                totals.append(
                    np.bincount(row_idx[is_hit], weighted_values, len(block)).astype(
                        float
                    )
                )
            summary = pa.record_batch(
                keys.columns + totals,
                [*keys.column_names, "term", "n", "n_bytes", *value_cols],
            )
            rare_cols = [
                *keys.take(row_idx[is_rare]).columns,
                terms.distinct.take(term_code[is_rare]),
                term_freq[is_rare],
            ]
            rare_cols += [
                pa.nulls(is_rare.sum(), dtype)
                for dtype in summary.schema.types[len(rare_cols) :]
            ]
            yield summary
            yield pa.record_batch(rare_cols, schema=summary.schema)

    fields = [
        "doc_id long, text_hash long, term binary, n long, n_bytes int",
        *[f"{v} double" for v in value_cols],
    ]
    partials = select_texts(docs, text_hash()).mapInArrow(
        join_frequent_terms, ", ".join(fields)
    )
    rare_terms = term_table.filter(~is_frequent).select(
        col("term").alias("key"), struct(*value_cols).alias("rare")
    )

    # Salt the summary rows' join key to avoid skew. No term contains the byte 0xFF, so these keys never match.
    salted_key = concat(
        lit(b"\xff"),
        pmod(F.hash("doc_id", "text_hash"), 1 << 20).cast("string").cast("binary"),
    )
    joined = partials.join(
        rare_terms, coalesce("term", salted_key) == col("key"), "left"
    )
    is_summary = col("term").isNull()
    n_rows = count_if(is_summary)
    return joined.groupBy("doc_id", "text_hash").agg(
        F.max("n_bytes").cast("long").alias("n_bytes"),
        F.max(when(is_summary, col("n"))).alias("n_terms"),
        *[
            (F.sum(coalesce(name, col("n") * col("rare")[name])) / n_rows).alias(name)
            for name in value_cols
        ],
        n_rows.alias("n_rows"),
    )
