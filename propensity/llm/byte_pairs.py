"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes on their own yields the same two tokens. Of all tokens that end a prefix, only one is therefore
compatible with the last token of the preceding bytes. A *prefix table* stores that token for every byte of a
pre-token. Token ids are recovered by backtracking through the table. Appending text only adds entries, and an edit
changes only the entries of the affected pre-tokens.
"""

import base64
import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.llm.blocks import (
    Batches,
    CachingEncoder,
    pre_tokenize,
    find_safe_boundaries,
    iter_text_blocks,
)
from propensity.llm.tables import select_texts

# The pre-tokenization pattern the rank files assume: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0, as hexadecimal code points. The tokenizers that use these rank files
# treat them as punctuation, whereas the ``regex`` package recognises them as letters and numbers.
_ADDED_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_ADDED_RANGES = [
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in _ADDED_AFTER_UNICODE_16.split()
]
_POST_UNICODE_16_PATTERN = re.compile(f"[{''.join(_ADDED_RANGES)}]")

_N_BYTES = 256
_PAIR_CACHE_SIZE = 1 << 17
_DECODE_BATCH_ROWS = 256

MergePairs = dict[int, tuple[int, int]]


def _fit(
    left: int,
    right: int,
    merge_pairs: MergePairs,
    merge_ranks: dict[tuple[int, int], int],
) -> bool:
    """Check compatibility: undo both tokens' merges, latest first, and verify no cross-boundary merge precedes them."""
    rank_limit = math.inf
    while merge_ranks.get((left, right), math.inf) >= rank_limit:
        if max(left, right) < _N_BYTES:
            return True
        if left > right:
            rank_limit, left = left, merge_pairs[left][1]
        else:
            # Rank ties go to the leftmost merge, which here is the one across the token boundary.
            rank_limit = right + 1
            right = merge_pairs[right][0]
    return False


def read_ranks(path: str) -> tuple[list[bytes], MergePairs]:
    """Read a rank file and return its tokens in rank order and the merge pair of each multibyte token."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokens = sorted(ranks, key=ranks.get)
    if (
        sorted(ranks.values()) != list(range(len(ranks)))
        or sum(len(t) == 1 for t in tokens[:_N_BYTES]) != _N_BYTES
    ):
        raise ValueError(f"{path} must rank the single bytes first and leave no gaps")
    merge_pairs, merge_ranks = {}, {}
    for rank, token in enumerate(tokens[_N_BYTES:], _N_BYTES):
        pairs = (
            (ranks.get(token[:split], rank), ranks.get(token[split:], rank))
            for split in range(1, len(token))
        )
        pair = next(
            (
                pair
                for pair in pairs
                if max(pair) < rank and _fit(*pair, merge_pairs, merge_ranks)
            ),
            None,
        )
        if pair is None:
            raise ValueError(f"token {rank} of {path} is no merge of two earlier ones")
        merge_pairs[rank], merge_ranks[pair] = pair, rank
    return tokens, merge_pairs


class PrefixEncoder:
    """Builds, reads and incrementally updates the prefix table of a single text."""

    def __init__(self, tokens: list[bytes], merge_pairs: MergePairs):
        merge_ranks = {pair: token for token, pair in merge_pairs.items()}
        self._fit = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: _fit(left, right, merge_pairs, merge_ranks)
        )
        self._sizes = list(map(len, tokens))
        self._longest = max(self._sizes)
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._matcher = ahocorasick.Automaton()
        for token, token_bytes in enumerate(tokens):
            self._matcher.add_word(token_bytes.decode("latin-1"), token)
        self._matcher.make_automaton()

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
            return self._matches(text)
        offsets = accumulate(
            map(len, self._matches(_POST_UNICODE_16_PATTERN.sub("!", text))), initial=0
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    def extend(self, table: list[int], pre_token: bytes) -> list[int]:
        """Complete a pre-token's prefix table in place, reusing any entries it already has."""
        sizes = self._sizes
        is_compatible = self._fit
        n_filled = len(table)
        for end, token in self._matcher.iter(
            pre_token.decode("latin-1"), max(n_filled - self._longest, 0)
        ):
            if end == n_filled and (
                sizes[token] > end or is_compatible(table[end - sizes[token]], token)
            ):
                table.append(token)
                n_filled += 1
        return table

    def table(self, text: bytes) -> list[int]:
        """Return the concatenated prefix tables of a text's pre-tokens."""
        return [
            token
            for match in self._split(text.decode())
            for token in self.extend([], match.encode())
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking from the last entry of a prefix table."""
        ids, end = [], len(table) - 1
        while end >= 0:
            ids.append(table[end])
            end -= self._sizes[table[end]]
        return ids[::-1]

    def edit(
        self, head: bytes, old: bytes, new: bytes, tail: bytes, table: list[int]
    ) -> tuple[list[int], int]:
        """Replace ``old`` with ``new`` in ``head + old + tail``; return the new table and recomputed entry count."""
        # Re-encode only between the nearest pre-token boundaries that depend solely on unchanged bytes.
        left = np.flatnonzero(find_safe_boundaries(head)[:-1]).max(initial=0)
        right = (
            np.flatnonzero(find_safe_boundaries(tail)[2:]).min(initial=len(tail) - 2)
            + 2
        )
        old_region, new_region = (
            head[left:] + middle + tail[:right] for middle in (old, new)
        )
        old_end_by_start = dict(self._spans(old_region))
        new_table, n_computed = table[:left], 0
        for start, end in self._spans(new_region):
            reusable_end = min(
                end, old_end_by_start.get(start, start), len(head) - left
            )
            reused_entries = table[left + start : left + reusable_end]
            n_computed += end - start - len(reused_entries)
            new_table += self.extend(reused_entries, new_region[start:end])
        return new_table + table[left + len(old_region) :], n_computed

    def _spans(self, text: bytes) -> Iterator[tuple[int, int]]:
        return pairwise(
            accumulate(
                (len(match.encode()) for match in self._split(text.decode())), initial=0
            )
        )


def _decode(token_bytes: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))),
        flat_ids,
        None,
    )
    token_lists = pa.ListArray.from_arrays(
        pc.subtract(ids.offsets, ids.offsets[0]), token_bytes.take(valid_ids)
    )
    return pc.binary_join(token_lists, b"")


class BytePairCodec:
    """Encodes, decodes and edits a DataFrame of texts using a rank file, which is read once and broadcast.

    There are no special tokens. A null text is treated as empty and has no ids. Every method returns one row per
    input row, including duplicates, runs in time linear in the text length, and requires no shuffle.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row, including duplicates. Null or empty texts have no ids.

        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        return self._spell(
            docs, "ids", lambda encoder, term: encoder.ids(encoder.table(term))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the output of ``encode`` plus the bytes ``decoded`` from those ids in the same task."""
        return self._spell(
            docs,
            "ids",
            lambda encoder, term: encoder.ids(encoder.table(term)),
            decoded=True,
        )

    def prefix_tables(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the prefix table ``last_tokens``, to be stored with the text for use by ``edit``."""
        return self._spell(docs, "last_tokens", PrefixEncoder.table)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``decoded`` bytes: empty if ``ids`` is null, null if any id is null or unknown."""
        vocabulary = self._vocabulary

        def decode_batches(batches: Batches) -> Batches:
            token_bytes = pa.array(vocabulary.value[0], pa.binary())
            for batch in batches:
                for block in pa.table(batch).to_batches(_DECODE_BATCH_ROWS):
                    yield pa.record_batch(
                        {
                            "doc_id": block["doc_id"],
                            "decoded": _decode(token_bytes, block["ids"]),
                        }
                    )

        typed_df = encoded_df.select(
            col("doc_id").cast("long"), col("ids").cast("array<long>")
        )
        return typed_df.mapInArrow(decode_batches, "doc_id long, decoded binary")

    def edit(self, edits: DataFrame) -> DataFrame:
        """Replace the characters ``text[start:end]`` with ``insert``, re-encoding only the surrounding region.

        Each row also carries its text's ``last_tokens``; a table that is null or has the wrong length is rebuilt.
        A null ``start`` appends, and a null ``end`` removes nothing. Returns ``doc_id``, the updated ``text``,
        ``last_tokens`` and ``ids`` (identical to a full re-encode), and ``n_computed``, the recomputed entry count.
        """
        vocabulary = self._vocabulary
        id_list = pa.list_(pa.int32())
        fields = pa.schema(
            {
                "text": pa.string(),
                "last_tokens": id_list,
                "ids": id_list,
                "n_computed": pa.int64(),
            }
        )

        def edit_row(encoder: PrefixEncoder, row: dict) -> dict:
            text = row["text"]
            start = len(row["text"]) if row["start"] is None else max(row["start"], 0)
            end = max(row["end"] or 0, start)
            head, old, new, tail = map(
                str.encode,
                (text[:start], text[start:end], row["insert"] or "", text[end:]),
            )
            if len(row["last_tokens"] or ()) == len(head + old + tail):
                table, n_computed = encoder.edit(
                    head, old, new, tail, row["last_tokens"] or []
                )
            else:
                table = encoder.table(head + new + tail)
                n_computed = len(head + new + tail)
            return dict(
                zip(
                    fields.names,
                    (head + new + tail, table, encoder.ids(table), n_computed),
                )
            )

        def edit_batches(batches: Batches) -> Batches:
            encoder = PrefixEncoder(*vocabulary.value)
            for block in iter_text_blocks(batches):
                edited = pa.RecordBatch.from_pylist(
                    [edit_row(encoder, row) for row in block.to_pylist()], fields
                )
                yield edited.add_column(0, "doc_id", block["doc_id"])

        schema = "doc_id long, text string, last_tokens array<int>, ids array<int>, n_computed long"
        return select_texts(edits, "last_tokens", "start", "end", "insert").mapInArrow(
            edit_batches, schema
        )

    def _spell(
        self,
        docs: DataFrame,
        output_col: str,
        encode_fn: Callable[[PrefixEncoder, bytes], list[int]],
        decoded: bool = False,
    ) -> DataFrame:
        """Apply ``encode_fn`` to each text's pre-tokens and concatenate the results into ``output_col``."""
        vocabulary = self._vocabulary

        def encode_batches(batches: Batches) -> Batches:
            prefix_encoder = PrefixEncoder(*vocabulary.value)
            token_bytes = pa.array(vocabulary.value[0], pa.binary())
            encoder = CachingEncoder(lambda term: encode_fn(prefix_encoder, term))
            for block in iter_text_blocks(batches):
                result = pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        output_col: encoder(pre_tokenize(block["text"])),
                    }
                )
                yield (
                    result.append_column(
                        "decoded", _decode(token_bytes, result[output_col])
                    )
                    if decoded
                    else result
                )

        return select_texts(docs).mapInArrow(
            encode_batches,
            f"doc_id long, {output_col} array<int>" + ", decoded binary" * decoded,
        )
