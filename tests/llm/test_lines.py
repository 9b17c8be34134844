"""Test that line deduplication matches an in-memory reference, regardless of partition and batch boundaries."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from propensity.llm.lines import (
    LineDedupRule,
    apply_bitmaps,
    compress_bitmap,
    drop_shared_lines,
    expand_bitmap,
    build_keep_bitmaps,
)
from tests.llm import brute_force
from tests.llm.corpora import Doc, frame, generate_text, count_rows_by


def expected_rows(docs: list[Doc], rule: LineDedupRule) -> Counter:
    """Compute the expected ID, line count, dropped line count and remaining text for each row."""
    occurrences_by_line = defaultdict(set)
    for doc in docs:
        for position, line in enumerate((doc.text or "").split("\n")):
            occurrences_by_line[
                brute_force.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
            ].add((doc.doc_id, doc.text or "", position))
    dropped = set()
    for key, occurrences in occurrences_by_line.items():
        if (
            len(key) >= rule.min_chars
            and len({occurrence[:2] for occurrence in occurrences}) >= rule.min_docs
        ):
            ordered = sorted(
                occurrences,
                key=lambda occurrence: (
                    occurrence[0] is not None,
                    occurrence[0],
                    occurrence[2],
                ),
            )
            dropped.update(ordered[rule.keep_first :])

    def expected_row(doc_id: int | None, text: str) -> tuple:
        lines = text.split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, text, position) not in dropped
        ]
        return doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)

    return Counter(expected_row(doc.doc_id, doc.text or "") for doc in docs)


def actual_rows(docs, rule: LineDedupRule) -> Counter:
    return count_rows_by(
        apply_bitmaps(docs, build_keep_bitmaps(docs, rule)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "text",
    )


@pytest.fixture
def short_ranges(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_line_deduplication_matches_reference(spark, corpus):
    assert actual_rows(corpus.frame(spark), LineDedupRule(2)) == expected_rows(
        corpus.docs, LineDedupRule(2)
    )


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(1, keep_first=True),
        LineDedupRule(12, 0, True),
        LineDedupRule(3, 6),
    ],
)
def test_counts_near_threshold_are_correct_across_partitions_and_batches(
    spark, short_ranges, rule
):
    rng = random.Random(0)
    lines_per_doc = [["Hot line", "", f"own {i}"] for i in range(90)]
    for line_id in range(40):
        for doc_lines in rng.sample(lines_per_doc, 7 + line_id % 7):
            doc_lines += rng.choices(
                [f"éé {line_id}", f" \téé {line_id}\r"], k=rng.randint(1, 3)
            )
    docs = [
        Doc(i or None, "\n".join(rng.sample(lines, len(lines))))
        for i, lines in enumerate(lines_per_doc)
    ]
    docs += docs[:30:3] * 9
    assert actual_rows(frame(spark, docs), rule) == expected_rows(docs, rule)


def test_normalizes_only_ascii_case_and_whitespace(spark):
    docs = frame(spark, ["Menu\nÉté\n\xa0x", " MENU\r\nété\nx"])
    text_by_id = dict(
        drop_shared_lines(docs, LineDedupRule(2)).select("doc_id", "text").collect()
    )
    assert text_by_id == {0: "Été\n\xa0x", 1: "été\nx"}


def test_drop_shared_lines_preserves_rows_and_other_columns(spark, odd_corpus):
    docs = odd_corpus.frame(spark)
    result = drop_shared_lines(docs, LineDedupRule(2))
    other_columns = [name for name in docs.columns if name != "text"]
    assert result.dtypes == docs.dtypes and count_rows_by(
        result, *other_columns
    ) == count_rows_by(docs, *other_columns)
    assert result.filter("text IS NULL").count() == docs.filter("text IS NULL").count()
    expected = Counter(
        (doc_id, text)
        for doc_id, _, _, text in expected_rows(
            odd_corpus.docs, LineDedupRule(2)
        ).elements()
    )
    assert count_rows_by(result.fillna({"text": ""}), "doc_id", "text") == expected


def test_bitmaps_are_compact_and_built_only_for_documents_with_dropped_lines(spark):
    docs = frame(spark, ["footer\n" * 100_000 + "own", "footer", generate_text(0)])
    bitmaps = {
        row.doc_id: row for row in build_keep_bitmaps(docs, LineDedupRule(2)).collect()
    }
    assert set(bitmaps) == {0, 1} and len(bitmaps[0].keep_bitmap) < 100
    assert np.flatnonzero(
        expand_bitmap(bitmaps[0].keep_bitmap, bitmaps[0].n_lines)
    ).tolist() == [100_000]


@pytest.mark.parametrize("n_lines", [1, 8, 9, 1_000])
def test_bitmap_compression_round_trips(n_lines):
    keep_mask = np.random.default_rng(n_lines).random(n_lines) < 0.5
    assert np.array_equal(expand_bitmap(compress_bitmap(keep_mask), n_lines), keep_mask)
