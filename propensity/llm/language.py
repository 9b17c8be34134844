"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is assigned the language whose dictionary
compresses it best, and is rejected if the margin over the second-best language is too small.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from propensity.llm.tables import create_literal_table, text_or_empty
from propensity.runtime import collect_bounded

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 5
_MIN_DICTIONARY_BYTES = 1_024

# Compress in independent blocks. Otherwise a long text's back-references to itself would outweigh the dictionary.
_BLOCK_BYTES = 4_096

_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguagePrediction(NamedTuple):
    """The predicted language and its relative reduction in compressed size over the second-best language."""

    lang_pred: str
    score: float


def _normalise_text(text: str) -> bytes:
    """Lower-case the text and strip ASCII digits and punctuation, which carry little language signal."""
    return b" ".join(text.lower().encode().translate(_ASCII_LETTERS_ONLY).split())


def train_dictionaries(
    docs: DataFrame,
    docs_per_language: int = 512,
    dictionary_bytes: int = 128 << 10,
    total_bytes: int = 32 << 20,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a bounded sample, ignoring rows with no label or no letters.

    Up to ``docs_per_language`` texts per label are sampled by hash, and an excerpt is taken from the middle of each.
    Every label gets a dictionary: with many labels, the dictionaries shrink to fit in ``total_bytes``, and
    ``ValueError`` is raised if they would be too small. The result is ordered by descending language frequency.
    """
    labelled = docs.select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        xxhash64("text").alias("draw"),
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    labels = collect_bounded(
        text_counts,
        total_bytes // _MIN_DICTIONARY_BYTES,
        f"languages to share {total_bytes} bytes",
    )
    sorted_labels = sorted(labels, key=lambda label: (-label.n_texts, label.lang))
    dictionary_bytes = min(dictionary_bytes, total_bytes // max(len(labels), 1))
    languages = broadcast(
        create_literal_table(
            docs.sparkSession, sorted_labels, "lang string, n_texts long"
        )
    )

    # Keep only about twice the target number of distinct texts before the shuffle, regardless of language skew
    # or duplicate texts.
    sampled = labelled.join(languages, "lang").filter(
        pmod("draw", "n_texts") < 2 * docs_per_language
    )
    excerpt_start = greatest(lit(1), ((length("text") - _BLOCK_BYTES) / 2).cast("int"))
    excerpts = sampled.select(
        "lang",
        "draw",
        substring("text", excerpt_start, lit(_BLOCK_BYTES)).alias("text"),
    ).distinct()

    def build_dictionary(sample: pa.Table) -> pa.Table:
        """Split the byte budget evenly across distinct excerpts, reallocating the bytes short ones do not use."""
        selected = sample.sort_by("draw")["text"][:docs_per_language].to_pylist()
        texts = sorted({*map(_normalise_text, selected)})
        parts = []
        remaining_bytes = dictionary_bytes
        for i, text in enumerate(sorted(texts, key=len)):
            budget = remaining_bytes // (len(texts) - i)
            parts.append((text[max(len(text) - budget, 0) // 2 :] + b" ")[:budget])
            remaining_bytes -= len(parts[-1])
        return pa.table({"lang": sample["lang"][:1], "content": [b"".join(parts)]})

    dictionaries = dict(
        excerpts.groupBy("lang")
        .applyInArrow(build_dictionary, "lang string, content binary")
        .collect()
    )
    return {
        language: dictionaries[language]
        for language, _ in sorted_labels
        if language in dictionaries
    }


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    dictionary = content and zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        dictionary or None,
        write_content_size=False,
        write_dict_id=False,
    )


def _predict_language(
    text: str,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    baseline: zstandard.ZstdCompressor,
) -> LanguagePrediction:
    if not compressors or not any(map(str.isalpha, text)):
        return LanguagePrediction(UNDETERMINED, 0.0)
    normalised = _normalise_text(text)
    blocks = [
        normalised[start : start + _BLOCK_BYTES]
        for start in range(0, len(normalised), _BLOCK_BYTES)
    ]

    def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(block)) for block in blocks)

    sizes = {
        language: get_compressed_size(compressor)
        for language, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    second_best_size = sizes[others[0]] if others else get_compressed_size(baseline)
    return LanguagePrediction(best, max(1 - sizes[best] / second_best_size, 0.0))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` columns, replacing existing columns with those names.

    Only the text column is read. The score is the margin over the second-best dictionary or, if there is only one,
    over compression without a dictionary. Rows scoring below ``min_margin`` are rejected. Ties resolve to the language
    listed first, with a score of 0. Null texts and texts with no letters are labelled ``und`` and rejected, as are all
    texts if ``dictionaries`` is empty. Texts are never truncated, duplicate rows each get a prediction, and an empty
    input gives an empty result.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _build_compressor(content)
            for language, content in broadcast_dictionaries.value.items()
        }
        baseline = _build_compressor(None)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [
                    _predict_language(text.as_py(), compressors, baseline)
                    for text in texts
                ],
                result_type,
            )

    prediction = predict(text_or_empty())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        | {
            "rejected": (prediction["score"] < min_margin)
            | (prediction["lang_pred"] == UNDETERMINED)
        }
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out rows that ``identify_languages`` rejects, preserving the input schema. Does not shuffle."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), dictionaries, min_margin
    )
    return predictions.filter(~col("rejected")).select("row.*")
