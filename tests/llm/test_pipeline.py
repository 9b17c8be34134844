"""Tests that each stage of the corpus pipeline removes only the documents it targets."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from propensity.llm import tables
from tests.llm.corpora import Corpus, Doc, replace_words, frame, generate_text


def read_stage_ids(spark, corpus: Corpus, output_dir) -> list[Counter]:
    """Run the pipeline and return the counts of the document ids written by each stage.

    Also asserts that every stage except the last preserves the input schema.
    """
    corpus_pipeline.run(spark, corpus.source, str(output_dir))
    *filtered_dfs, packed_df = [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.schema == corpus.frame(spark).schema for df in filtered_dfs)
    rows_by_stage = [
        df.select("doc_id").collect()
        for df in (*filtered_dfs, packed_df.filter("start = 0"))
    ]
    return [Counter(row.doc_id for row in rows) for rows in rows_by_stage]


@pytest.mark.parametrize(
    "max_broadcast", [tables.MAX_BROADCAST_KEYS, 0], ids=["broadcast ids", "id buckets"]
)
def test_each_stage_removes_expected_documents(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_broadcast)
    clean_docs = [
        Doc(i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(["north", "south"] * 20)
    ]
    injected_docs = [
        Doc(50, "1 2 3 " * 40),
        Doc(51, generate_text(51, 30), "north"),
        Doc(52, f"{generate_text(52, 30)} " * 5, "north"),
        Doc(53, clean_docs[2].text.upper(), "north"),
        Doc(54, replace_words(clean_docs[4].text, 20, 60, 100, 140), "north"),
        Doc(55, replace_words(clean_docs[6].text, 20, 60, 100, 140, 180), "north"),
    ]
    corpus = Corpus.write(tmp_path, clean_docs + injected_docs)
    expected_ids = Counter(doc.doc_id for doc in corpus.docs)
    ids_by_stage = read_stage_ids(spark, corpus, tmp_path / "out")
    for actual_ids, removed_ids in zip(
        ids_by_stage, ([50], [51, 52], [2], [54], []), strict=True
    ):
        expected_ids -= Counter(removed_ids)
        assert actual_ids == expected_ids


def test_all_stages_handle_edge_case_rows(spark, odd_corpus, tmp_path):
    *_, packed_ids = read_stage_ids(spark, odd_corpus, tmp_path)
    assert packed_ids == Counter(
        [*{*range(60)} - {30}, 200, 202, 205, 206, 206, None, -(2**63), 2**63 - 1]
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus, tmp_path):
    assert not any(read_stage_ids(spark, empty_corpus, tmp_path))


def test_language_stage_keeps_all_documents_of_unlabelled_corpus(spark):
    docs = [Doc(0, generate_text(0)), Doc(1, None)]
    assert (
        corpus_pipeline.keep_identified(spark, frame(spark, docs), "").collect() == docs
    )


def test_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def drop_first_row(spark, docs, source):
        input_counts.append(docs.count())
        if len(input_counts) == 3:
            raise RuntimeError("stopped")
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_row) for name in "abc"]
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "out"))
    Corpus.write(tmp_path, [Doc(i, "text") for i in range(5)])
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    assert (run().count(), run().count(), input_counts) == (2, 2, [5, 4, 3, 3])
    Corpus.write(tmp_path, [Doc(i, "text") for i in range(9)])
    assert (run().count(), input_counts[4:]) == (6, [9, 8, 7])
