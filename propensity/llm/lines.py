"""Remove lines that many documents share, such as menus, footers and cookie notices.

Only hashes and positions are sorted. They are range-partitioned by hash, document and position to avoid skew: a line
found in a third of all documents is spread over a third of the tasks. Each task streams through its sorted partition,
seeing each line's earliest occurrence first. The results are joined back to the documents as compressed bitmaps.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    lit,
    nullif,
    octet_length,
    replace,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from propensity.llm.blocks import (
    Batches,
    to_utf8_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    iter_text_blocks,
)
from propensity.llm.tables import row_key, text_hash, select_texts
from propensity.runtime import cached, checkpoint_dataframe

_LINE = ["hash_high", "hash_low"]
_DOCUMENT = ["doc_id", "text_hash"]
_SORT_COLUMNS = [*_LINE, *_DOCUMENT, "position"]

# `position` is a line's first position in a document; `later` holds its other positions as packed 32-bit integers.
_OCCURRENCE_SCHEMA = "hash_high long, hash_low long, doc_id long, text_hash long, n_lines int, position int, later binary"
_SCAN_RESULT_SCHEMA = f"{_OCCURRENCE_SCHEMA}, is_first boolean, is_open boolean"


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. A line's *key* is the line trimmed of ASCII whitespace, with A to Z lowercased.

    Attributes:
        min_docs: Drop lines whose key appears in at least this many documents.
        min_chars: Always keep lines whose key has fewer code points than this. The default keeps blank lines.
        keep_first: Keep the first occurrence of each shared key, ordered by ``doc_id`` and then position. With
            ``min_docs=1``, every line of the corpus then occurs once.
    """

    min_docs: int = 10
    min_chars: int = 1
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.min_docs < 1:
            raise ValueError("min_docs must be at least 1")


def compress_bitmap(keep_mask: np.ndarray) -> bytes:
    """Pack the mask into one bit per line, most significant bit first, and compress it as a raw deflate stream."""
    return zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS)


def expand_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decompress the output of ``compress_bitmap`` into a boolean mask of length ``n_lines``."""
    bits = np.frombuffer(zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8)
    return np.unpackbits(bits, count=n_lines).view(bool)


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document with at least one dropped line.

    The output columns are ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    Texts of any length are split at every line feed, and a null or empty text counts as one empty line. Rows with the
    same id and text count as one document. Null ids sort first, and texts that share an id are ordered by their hash.
    Keys are compared by a 128-bit hash. An empty input returns no rows, and other input columns are ignored.
    """

    def scan(df: DataFrame, is_cut: bool) -> DataFrame:
        return df.sortWithinPartitions(_SORT_COLUMNS).mapInArrow(
            lambda batches: _scan_shared_lines(batches, rule, is_cut),
            _SCAN_RESULT_SCHEMA,
        )

    def hash_lines(batches: Batches) -> Batches:
        return (
            _extract_occurrences(block, rule.min_chars)
            for block in iter_text_blocks(batches)
        )

    with cached(
        select_texts(docs, text_hash()).mapInArrow(hash_lines, _OCCURRENCE_SCHEMA)
    ) as occurrences:
        scan_results = checkpoint_dataframe(
            scan(occurrences.repartitionByRange(*_SORT_COLUMNS), is_cut=True)
        )
    boundary_occurrences = (
        scan_results.filter("is_open").select(occurrences.columns).repartition(*_LINE)
    )
    shared_occurrences = scan_results.filter("NOT is_open").union(
        scan(boundary_occurrences, is_cut=False)
    )

    dropped_first_position = when(
        ~(col("is_first") & lit(rule.keep_first)), col("position")
    )
    drops_per_doc = shared_occurrences.groupBy(*_DOCUMENT, "n_lines").agg(
        collect_list(dropped_first_position).alias("firsts"),
        collect_list(nullif("later", lit(b""))).alias("laters"),
        (count(dropped_first_position) + F.sum(expr("length(later) DIV 4"))).alias(
            "n_dropped"
        ),
    )

    @arrow_udf("binary")
    def build_bitmap_udf(
        n_lines: pa.Array, firsts: pa.Array, laters: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _build_bitmap,
                n_lines.to_pylist(),
                firsts.to_pylist(),
                laters.to_pylist(),
            ),
            pa.binary(),
        )

    keep_bitmap = build_bitmap_udf("n_lines", "firsts", "laters").alias("keep_bitmap")
    return drops_per_doc.filter("n_dropped > 0").select(
        *_DOCUMENT, "n_lines", "n_dropped", keep_bitmap
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, the filtered ``text`` and ``keep_bitmap`` for each input row.

    The bitmap is null if no lines are dropped. The output text is empty if the input is null or all lines are dropped.
    """
    joined = _join_bitmaps(select_texts(docs, text_hash()), bitmaps)
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    count_columns = n_lines.cast("long").alias("n_lines"), zeroifnull(
        "n_dropped"
    ).alias("n_dropped")
    return joined.select(
        "doc_id",
        *count_columns,
        _filter_lines(col("text")).alias("text"),
        "keep_bitmap",
    )


def drop_shared_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove the lines matching ``rule``, preserving all rows and columns of ``docs``. Null texts stay null."""
    nested_docs = docs.select("doc_id", text_hash(), struct("*").alias("row"))
    joined = _join_bitmaps(nested_docs, build_keep_bitmaps(docs, rule))
    return joined.select(
        col("row").withField("text", _filter_lines(col("row.text"))).alias("row")
    ).select("row.*")


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Left-join the bitmaps to their documents.

    This is the only step that shuffles texts. A shuffle hash join with the bitmaps as build side avoids sorting them.
    """
    keyed_bitmaps = bitmaps.select(
        row_key().alias("key"), "n_dropped", "keep_bitmap"
    ).hint("shuffle_hash")
    return docs.withColumn("key", row_key()).join(keyed_bitmaps, "key", "left")


def _filter_lines(text: Column) -> Column:
    def apply_bitmap(text_bytes: bytes | None, bitmap: bytes | None) -> bytes | None:
        if not text_bytes or bitmap is None:
            return text_bytes
        lines = text_bytes.split(b"\n")
        return b"\n".join(compress(lines, expand_bitmap(bitmap, len(lines)).tolist()))

    @arrow_udf("binary")
    def apply_bitmap_udf(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            map(apply_bitmap, to_utf8_bytes(texts), bitmaps.to_pylist()), pa.binary()
        )

    return apply_bitmap_udf(text.cast("string"), "keep_bitmap").cast("string")


def _build_bitmap(n_lines: int, firsts: list[int], laters: list[bytes]) -> bytes:
    keep_mask = np.ones(n_lines, bool)
    keep_mask[firsts] = keep_mask[np.frombuffer(b"".join(laters), np.int32)] = False
    return compress_bitmap(keep_mask)


def _extract_occurrences(block: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """Return one row per text and line key, regardless of how often the key repeats in the text."""
    lines = pc.split_pattern(pc.ascii_lower(block["text"]), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten()).dictionary_encode()
    n_lines = lines.value_lengths().to_numpy()
    hashes = np.frombuffer(
        b"".join(map(xxh3_128_digest, to_utf8_bytes(keys.dictionary))), np.int64
    ).reshape(-1, 2)
    key_ids = keys.indices.to_numpy()
    doc_offsets = lengths_to_offsets(n_lines)

    eligible_idx = np.flatnonzero(
        pc.utf8_length(keys.dictionary).to_numpy()[key_ids] >= min_chars
    )
    doc_key_pairs = (
        offsets_to_segment_ids(doc_offsets)[eligible_idx] << 32 | key_ids[eligible_idx]
    )
    sort_order = np.argsort(doc_key_pairs, kind="stable")
    line_idx = eligible_idx[sort_order]
    doc_key_pairs = doc_key_pairs[sort_order]
    positions = (line_idx - doc_offsets[doc_key_pairs >> 32]).astype(np.int32)
    first_idx = np.flatnonzero(np.diff(doc_key_pairs, prepend=-1))
    later_positions = pack_segments(
        np.delete(positions, first_idx),
        np.append(first_idx, len(line_idx)) - np.arange(len(first_idx) + 1),
    )

    doc_idx, (hash_high, hash_low) = (
        doc_key_pairs[first_idx] >> 32,
        hashes[key_ids[line_idx[first_idx]]].T,
    )
    columns = [
        hash_high,
        hash_low,
        *block.select(_DOCUMENT).take(doc_idx).columns,
        n_lines[doc_idx],
        positions[first_idx],
        later_positions,
    ]
    return pa.record_batch(
        columns, [*_LINE, *_DOCUMENT, "n_lines", "position", "later"]
    )


def _scan_shared_lines(
    batches: Batches, rule: LineDedupRule, is_cut: bool
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences and yield those of shared lines, buffering at most ``min_docs`` rows between batches.

    Set ``is_cut`` when the input is one range partition of a larger dataset, so its first and last line keys may
    continue in adjacent partitions. The first ``min_docs`` documents of those keys are then yielded with ``is_open``
    set, which is enough to resolve them in a second pass.
    """
    buffered, in_leading_group = None, is_cut

    def append_flags(
        rows: pa.RecordBatch, is_first: np.ndarray, is_open: np.ndarray
    ) -> pa.RecordBatch:
        return rows.append_column("is_first", pa.array(is_first)).append_column(
            "is_open", pa.array(is_open)
        )

    for batch in _deduplicate_occurrences(batches):
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        group_offsets = np.append(
            np.flatnonzero(_differs_from_previous(rows, _LINE)), len(rows)
        )
        group_ids = offsets_to_segment_ids(group_offsets)
        rank = np.arange(len(rows)) - group_offsets[group_ids]
        is_shared = np.diff(group_offsets)[group_ids] >= rule.min_docs
        is_buffered = (group_ids == group_ids[-1]) & (rank < rule.min_docs)
        is_open = (group_ids == 0) & (rank < rule.min_docs) & in_leading_group
        yield append_flags(rows, rank == 0, is_open).filter(
            (is_shared | is_open) & ~is_buffered
        )
        buffered = rows.filter(is_buffered)
        in_leading_group = in_leading_group and group_ids[-1] == 0
    if buffered is not None and (is_cut or len(buffered) >= rule.min_docs):
        yield append_flags(
            buffered, np.arange(len(buffered)) == 0, np.full(len(buffered), is_cut)
        )


def _deduplicate_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted occurrences by line key and document, so that duplicate documents count once."""
    previous_row = []
    for batch in filter(len, batches):
        is_new = _differs_from_previous(
            pa.concat_batches([*previous_row, batch]), [*_LINE, *_DOCUMENT]
        )[len(previous_row) :]
        previous_row = [batch.slice(len(batch) - 1)]
        if is_new.any():
            yield batch.filter(is_new)


def _differs_from_previous(rows: pa.RecordBatch, column_names: list[str]) -> np.ndarray:
    differs = np.arange(len(rows)) == 0
    for column in rows.select(column_names).columns:
        for values in (
            column.fill_null(0).to_numpy(),
            column.is_null().to_numpy(zero_copy_only=False),
        ):
            differs[1:] |= values[1:] != values[:-1]
    return differs
