"""Apply and invert the fill-in-the-middle (FIM) training transformation (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end. Texts stay in UTF-8 throughout:
an index of just the multibyte characters converts between byte and code point offsets. No shuffle is required, and
sampling is deterministic in the seed and document id, so a retried task produces the same rows.
"""

from dataclasses import dataclass
from itertools import product
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from propensity.llm.blocks import (
    to_utf8_bytes,
    lengths_to_offsets,
    pack_segments,
    iter_text_blocks,
)
from propensity.llm.tables import select_texts

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class MultibyteIndex(NamedTuple):
    """Start offsets of the multibyte characters in a UTF-8 buffer, in ``bytes`` and in code points (``chars``).

    ``excess[i]`` is the number of continuation bytes in the first ``i`` multibyte characters. The text between two
    entries is ASCII, so offsets there convert by adding a constant. Pure ASCII text has an empty index.
    """

    bytes: np.ndarray
    chars: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "MultibyteIndex":
        """Build the index for an array of UTF-8 bytes."""
        lead_offsets = np.flatnonzero(data >= 0xC0)
        excess = lengths_to_offsets(
            1 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        )
        return cls(lead_offsets, lead_offsets - excess[:-1], excess)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return char_offsets + self.excess[np.searchsorted(self.chars, char_offsets)]

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, rounding up within a multibyte character."""
        n_preceding = np.searchsorted(self.bytes, byte_offsets)
        return np.maximum(
            byte_offsets - self.excess[n_preceding],
            np.append(0, self.chars + 1)[n_preceding],
        )


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling, splitting and sentinel settings for the FIM transformation.

    Attributes:
        percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use suffix-prefix-middle (SPM) order.
        unit: Granularity of the two split points. A ``token`` is a word with its leading ASCII whitespace, or a
            text's trailing whitespace; a ``char`` is a code point; a ``byte`` split point is rounded up to a
            character boundary.
        seed: Random seed for all sampling, which can be varied per epoch, for example.
        prefix_mark: Sentinel before the prefix. The three sentinels must not overlap themselves or one another.
        suffix_mark: Sentinel before the suffix.
        middle_mark: Sentinel before the middle.
    """

    percent: int = 50
    spm_percent: int = 80
    unit: Literal["token", "char", "byte"] = "token"
    seed: int = 42
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in ("token", "char", "byte"):
            raise ValueError(f"there is no unit {self.unit!r}")
        pairs = list(product(self.marks, repeat=2))
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )
        if has_overlap or sum(left in right for left, right in pairs) > len(self.marks):
            raise ValueError(
                "with these marks, a rearranged text could be read in two ways"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinels."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def rearrange(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` per row.

        A text stays ``plain``, with null lengths, if it is not sampled, is null or empty, or contains a sentinel.
        Equal split points give an empty middle. Splits can fall anywhere in a text of any length. Duplicate rows
        get identical results, and rows with a null id are sampled by their text. Other columns are ignored, and
        empty input returns no rows.
        """
        text = col("text")
        digest = sha2(
            concat(lit(f"{self.seed}:"), coalesce(col("doc_id").cast("string"), text)),
            256,
        )
        rand_a, rand_b, rand_sample, rand_order = (
            conv(substring(digest, pos, 8), 16, 10).cast("long")
            for pos in (1, 9, 17, 25)
        )
        is_plain = (text == "") | (rand_sample % 100 >= self.percent)
        for sentinel in self.marks:
            is_plain |= text.contains(sentinel)
        form = (
            when(is_plain, PLAIN)
            .when(rand_order % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )
        prepared_df = select_texts(docs).withColumns(
            {"form": form, "one": rand_a, "other": rand_b}
        )
        return prepared_df.mapInArrow(
            lambda batches: map(self._rearrange_block, iter_text_blocks(batches)),
            _SCHEMA,
        )

    def restored(self, output: Column, form: Column) -> Column:
        """Invert ``rearrange``, reconstructing the exact original text from only ``output`` and ``form``."""
        prefix_mark, suffix_mark, middle_mark = self.marks

        def extract_outer_parts(
            first_sentinel: str, second_sentinel: str
        ) -> tuple[Column, Column]:
            outer = substring_index(
                substring_index(output, middle_mark, 1), first_sentinel, -1
            )
            return substring_index(outer, second_sentinel, 1), substring_index(
                outer, second_sentinel, -1
            )

        middle = substring_index(output, middle_mark, -1)
        prefix, suffix = extract_outer_parts(prefix_mark, suffix_mark)
        from_psm = concat(prefix, middle, suffix)
        suffix, prefix = extract_outer_parts(suffix_mark, prefix_mark)
        return (
            when(form == PSM, from_psm)
            .when(form == SPM, concat(prefix, middle, suffix))
            .otherwise(output)
        )

    def _rearrange_block(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Transform a block's texts as one concatenated, indexed buffer; all offsets are relative to that buffer."""
        texts = to_utf8_bytes(block["text"])
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        index = MultibyteIndex.of(data)
        n_units, splits = self._cuts(
            data,
            text_offsets,
            index,
            np.stack([block["one"].to_numpy(), block["other"].to_numpy()]),
        )

        part_offsets = np.append(
            np.vstack([text_offsets[:-1], index.to_bytes(splits)]).T, len(data)
        )
        parts = pack_segments(data, part_offsets).view(pa.string())
        prefix, middle, suffix = (
            parts.take(np.arange(part, len(parts), 3)) for part in range(3)
        )
        is_plain, is_spm = (
            pc.equal(block["form"], form).to_numpy(zero_copy_only=False)
            for form in (PLAIN, SPM)
        )
        prefix = pc.binary_join_element_wise(self.prefix_mark, prefix, "")
        suffix = pc.binary_join_element_wise(self.suffix_mark, suffix, "")
        outer = pc.if_else(is_spm, suffix, prefix), pc.if_else(is_spm, prefix, suffix)
        rearranged = pc.binary_join_element_wise(*outer, self.middle_mark, middle, "")
        output = pc.if_else(is_plain, block["text"].cast(pa.string()), rearranged)

        lengths = np.diff(
            splits, axis=0, prepend=index.to_chars(text_offsets[None, :-1])
        )
        columns = [
            block["doc_id"],
            n_units,
            block["form"],
            *[pa.array(values, mask=is_plain) for values in lengths],
            output,
        ]
        return pa.record_batch(
            columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        )

    def _cuts(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        index: MultibyteIndex,
        random_values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's unit count and the code point offsets where its prefix and middle end."""

        def sample_splits(unit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.diff(unit_offsets), unit_offsets[:-1] + np.sort(
                random_values % (np.diff(unit_offsets) + 1), axis=0
            )

        if self.unit == "char":
            return sample_splits(index.to_chars(text_offsets))
        if self.unit == "byte":
            n_units, splits = sample_splits(text_offsets)
            return n_units, index.to_chars(splits)
        is_whitespace = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
        is_token_start = np.zeros(len(data) + 1, bool)
        is_token_start[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
        is_token_start[text_offsets] = True
        token_starts = np.flatnonzero(is_token_start)
        n_units, splits = sample_splits(np.searchsorted(token_starts, text_offsets))
        return n_units, index.to_chars(token_starts[splits])
