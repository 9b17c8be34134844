"""Count tokens per document without materializing token ids.

Tokens never cross pre-token boundaries, and a corpus has far fewer distinct pre-tokens than words. Each pre-token is
therefore tokenized once for the whole corpus, and a document's count is the sum of frequency times token count.
"""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from propensity.llm.blocks import Batches
from propensity.llm.terms import MAX_BROADCAST_BYTES, count_terms, sum_term_values
from propensity.llm.tokenizer_files import TokenizerFile
from propensity.runtime import checkpoint_dataframe

_TERMS_PER_CALL = 256


def add_term_token_counts(terms: DataFrame, tokenizer_file: TokenizerFile) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each pre-token, to a table of pre-token frequencies."""

    def count_batch_tokens(batches: Batches) -> Batches:
        tokenizer = tokenizer_file.load()
        for batch in batches:
            chunks = batched(
                batch["term"].cast(pa.string()).to_pylist(), _TERMS_PER_CALL
            )
            counts = [
                len(encoding)
                for chunk in chunks
                for encoding in tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    return terms.mapInArrow(count_batch_tokens, "term binary, n long, n_tokens long")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, using a ``tokenizers`` JSON file.

    No special tokens are added and no truncation or padding is applied; a special token in a text counts as one token.
    Null and empty texts have zero tokens. Duplicate rows, and rows with a duplicate or null id, are each counted
    separately. At most ``max_broadcast_bytes`` of the pre-token table are broadcast; this does not affect the result.
    Texts of any length are processed in full, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_file = TokenizerFile.read(docs.sparkSession, tokenizer_path)
    term_token_counts = checkpoint_dataframe(
        add_term_token_counts(count_terms(docs, tokenizer_file.split), tokenizer_file)
    )
    doc_totals = sum_term_values(
        docs, tokenizer_file.split, term_token_counts, max_broadcast_bytes
    )
    exploded = doc_totals.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    return exploded.select("doc_id", "n_bytes", col("n_tokens").cast("long"))
