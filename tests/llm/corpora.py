"""Small test corpora. All texts, hosts and labels are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import cycle
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka ro sk vik tor gen by ul fj and str ok".split(),
    "south": "la mi ño sé ia dos que ra ción el mu za".split(),
    "east": "ни ко ла ст во да ре пу ми ша".split(),
}

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row kept score rejected lang_pred text_hash host words lines n n_tokens term draw stream tie place own "
    "shard slot bucket digest component_id recipe chunk position ids start length family gram _salt _slice"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 --- 67",
    "It's  they'll we'VE 'd isn't!!  \n\n  trailing  ",
    "no\xa0break\u2003em\u0085next line\x1cfile\x00nul",
    "İstanbul STRASSE straße ΣΟΦΟΣ Kelvin \u212a ÉCOLE école e\u0301cole <\u0338",
    "日本語のテキスト、空白なし。👩‍👩‍👧 ١٢٣ ½",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> x<|endoftext|",
    "# * $ % & | < > X x\nsame line\r\nsame line\r\n\n \nsame line",
    "go go go go go go",
    "z" * 70_000,
]

# Fragments that exercise pre-tokenizer boundaries when concatenated.
FRAGMENTS = [
    *"aZs9'.!<|_ é日\n\t\r\x0b\x1c\x85\xa0\u2003\u0301",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = "example.org"


def generate_text(seed: int | str, n_words: int = 80, lang: str = "north") -> str:
    """Generate deterministic text of synthetic words, with punctuation and line breaks."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


def random_texts(n: int) -> list[str]:
    """Return ``n`` random concatenations of ``FRAGMENTS``."""
    rng = random.Random(n)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(n)]


def replace_words(text: str, *positions: int, mark: str = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    return " ".join(
        f"edit{mark}{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return ordinary documents plus nulls in every column, unusual and very long texts, and duplicate texts and rows."""
    languages = list(SYLLABLES)
    docs = [
        Doc(
            i,
            generate_text(i, 60 + 7 * i, languages[i % 3]),
            languages[i % 3],
            f"site{i % 4}.test",
        )
        for i in range(60)
    ]
    sources = cycle([None, "", "site1.test"])
    docs += map(Doc, range(100, 200), EDGE_CASE_TEXTS, cycle([None, "north"]), sources)
    long_text = generate_text("long", 330_000)
    return docs + [
        Doc(200, long_text, "north"),
        Doc(201, long_text + " the end", None),
        Doc(202, docs[30].text.upper(), "north"),
        Doc(203, replace_words(docs[33].text, 100), "north"),
        Doc(204, None, None, None),
        Doc(-(2**63), generate_text("lowest")),
        Doc(2**63 - 1, generate_text("highest")),
        *[Doc(205, generate_text("repeated"), "north")] * 3,
        Doc(206, generate_text("one of two")),
        Doc(206, generate_text("two of two")),
        Doc(None, generate_text("no id")),
        Doc(None, docs[3].text),
        *[Doc(None, None, None, None)] * 2,
    ]


def docs_to_table(docs: Iterable[Doc], extra_columns: Iterable[str] = ()) -> pa.Table:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    for name in extra_columns:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return table


def frame(spark: SparkSession, docs: Iterable[Doc | str | None]) -> DataFrame:
    """Create a DataFrame of documents. Plain texts get their zero-based index as ``doc_id``."""
    return spark.createDataFrame(
        docs_to_table(
            doc if isinstance(doc, Doc) else Doc(i, doc) for i, doc in enumerate(docs)
        )
    )


class Corpus(NamedTuple):
    """A source directory and the documents it contains."""

    source: str
    docs: list[Doc]

    @classmethod
    def write(cls, directory: Path, docs: list[Doc]) -> "Corpus":
        pq.write_table(
            docs_to_table(docs, CONFLICTING_COLUMNS), directory / "documents.parquet"
        )
        return cls(str(directory), docs)

    @classmethod
    def read(cls, source: str) -> "Corpus":
        rows = pq.read_table(
            f"{source}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
        return cls(source, [Doc(**row) for row in rows])

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.source}/documents.parquet")


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
