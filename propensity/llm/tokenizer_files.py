"""Load ``tokenizers`` JSON files. They are read on the driver and broadcast, so executors need no local copy."""

import os
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from propensity.llm.blocks import Terms, pre_tokenize

# Covers every kind of boundary that ``pre_tokenize`` splits on.
_PROBE_TEXT = "It's one.  Two,\tthree!\n\n four\r\n(five)   six_seven: 89 é.\n"


class TokenizerFile(NamedTuple):
    """A tokenizer's broadcast JSON definition and its special tokens."""

    definition: Broadcast
    specials: tuple[str, ...]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read a JSON file; raise ``ValueError`` if its tokens cross word boundaries or depend on adjacent words."""
        tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special_tokens = tuple(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(
            f"a{special}b  {special}  c\n" for special in special_tokens
        )
        terms = pre_tokenize(pa.array([probe]), special_tokens)
        pre_tokens = [
            term.decode() for term in terms.distinct.take(terms.codes).to_pylist()
        ]
        probe_ids, *pre_token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (probe, *pre_tokens)
        ]
        if probe_ids != [token_id for ids in pre_token_ids for token_id in ids]:
            raise ValueError(f"{path} does not tokenize word by word")
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), special_tokens)

    def load(self) -> Tokenizer:
        """Load the tokenizer with parallelism disabled, since each task has a single core."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.definition.value)

    def split(self, texts: pa.Array) -> Terms:
        """Split texts into pre-tokens, keeping special tokens intact."""
        return pre_tokenize(texts, self.specials)
