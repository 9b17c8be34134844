"""Paragraph feature extraction and labelled training examples for the licence classifier."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    lower,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from propensity.llm.license_texts import OTHER_LICENSE_NAMES, UNKNOWN
from propensity.llm.tables import let, row_key, text_hash, select_texts
from propensity.runtime import checkpoint_dataframe

# Minimum weighted fraction of a template's n-grams that a paragraph must contain to match that notice.
MIN_SIMILARITY = 0.6

# A line break ends a paragraph unless the line ends mid-sentence.
PARAGRAPH_BREAK = r"\n(?<![\p{Ll},]\r?\n)"

# A multi-licence paragraph is split between the licence names, and each part is classified separately.
NEXT_LICENSE = r" (?:OR (?<=SPDX-License-Identifier:.{1,200})|(?<=[Ll]icen[sc]e )(?:and|or) (?=the |under ))"

_MAX_CONTEXTS = 256
_HELD_OUT_ONE_IN = 5
_DROP_ONE_WORD_IN = 16


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """Return one row per ``paragraph`` part, with the row ``key`` and zero-based ``paragraph_no`` and ``part_no``."""
    exploded = posexplode(split("text", PARAGRAPH_BREAK)).alias(
        "paragraph_no", "paragraph"
    )
    paragraphs = select_texts(docs, text_hash()).select(
        row_key().alias("key"), exploded
    )
    may_be_multi_license = col("paragraph").contains("icen")
    parts = when(may_be_multi_license, split("paragraph", NEXT_LICENSE)).otherwise(
        array("paragraph")
    )
    return paragraphs.select(
        "key", "paragraph_no", posexplode(parts).alias("part_no", "paragraph")
    )


def extract_words(text: Column) -> Column:
    """Tokenise text into lower-case alphanumeric words, normalising "licence" to "license"."""
    return regexp_extract_all(
        replace(lower(text), lit("licence"), lit("license")), lit(r"[\pL\pN]+"), 0
    )


def extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams of a short text."""

    def build_ngrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return array_distinct(array_compact(concat(words, bigrams)))

    return let(words, build_ngrams)


def compute_template_weights(notices: DataFrame) -> DataFrame:
    """Compute each ``gram``'s ``share`` of its template, weighted inversely to the number of families that use it."""
    ngrams = notices.filter(col("family") != UNKNOWN).select(
        "family", "template", explode("grams").alias("gram")
    )
    weighted = ngrams.withColumn(
        "weight", 1 / size(collect_set("family").over(Window.partitionBy("gram")))
    )
    share = col("weight") / F.sum("weight").over(
        Window.partitionBy("family", "template")
    )
    return checkpoint_dataframe(
        weighted.select("family", "template", "gram", share.alias("share")).coalesce(1)
    )


def sample_background_paragraphs(
    docs: DataFrame, template_weights: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct paragraphs by hash; return the ``grams`` of those matching no template."""
    sampled_docs = docs.filter(
        pmod(xxhash64("text"), lit(max(docs.count(), 1))) < sample_size
    )
    paragraphs = split_paragraphs(sampled_docs).select("paragraph").distinct()
    sample = (
        paragraphs.withColumn("draw", xxhash64("paragraph"))
        .orderBy("draw")
        .limit(sample_size)
    )
    sample = checkpoint_dataframe(
        sample.select(
            "draw", extract_ngrams(extract_words(col("paragraph"))).alias("grams")
        )
    )
    matches = sample.select("draw", explode("grams").alias("gram")).join(
        broadcast(template_weights), "gram"
    )
    similarities = matches.groupBy("draw", "family", "template").agg(
        F.sum("share").alias("similarity")
    )
    notices = similarities.filter(col("similarity") >= MIN_SIMILARITY).select("draw")
    return checkpoint_dataframe(sample.join(broadcast(notices), "draw", "left_anti"))


def build_labelled_examples(
    notices: DataFrame, background: DataFrame, unknown_label: int
) -> DataFrame:
    """Build labelled ``grams`` from the notices, their augmented variants and the background paragraphs.

    Notices are augmented with word dropout and by embedding them in a background paragraph. About a fifth of the
    examples are marked ``held_out``. The split is grouped by template, so all variants stay together, or by licence
    name for licences outside the known families.
    """
    variants = notices.withColumn(
        "variant", explode(sequence(lit(0), col("n_variants") - 1))
    )
    variants = variants.withColumn("draw", xxhash64("template", "variant"))
    keep_all_words = col("variant") % 3 != 2
    words = F.filter(
        "words",
        lambda _, i: keep_all_words
        | (pmod(xxhash64("draw", i), lit(_DROP_ONE_WORD_IN)) > 0),
    )
    bucket = pmod("draw", lit(_MAX_CONTEXTS)).alias("slot")
    contexts = broadcast(
        background.groupBy(bucket).agg(min_by("grams", "draw").alias("context"))
    )
    with_context = variants.withColumn(
        "slot", when(col("variant") % 2 == 1, bucket)
    ).join(contexts, "slot", "left")
    ngrams = array_union(
        extract_ngrams(words), coalesce("context", array().cast("array<string>"))
    )
    other_license = nullif(
        regexp_extract("template", "|".join(map(re.escape, OTHER_LICENSE_NAMES)), 0),
        lit(""),
    )
    split_hash = xxhash64(coalesce(other_license, "template"))
    notice_examples = with_context.select(
        "label", ngrams.alias("grams"), split_hash.alias("draw")
    )
    examples = notice_examples.union(
        background.select(lit(unknown_label), "grams", "draw")
    )
    return examples.select(
        "label", "grams", (pmod("draw", lit(_HELD_OUT_ONE_IN)) == 0).alias("held_out")
    )
