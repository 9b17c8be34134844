"""Tests that group totals are correct under skew and that filters keep the same rows with broadcast or bucketed ids."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from propensity.llm import tables
from propensity.llm.id_buckets import IdBuckets
from propensity.llm.tables import filter_kept_rows, text_hash, with_group_totals
from propensity.sources.folders import Folder
from tests.llm.corpora import Doc, frame, count_rows_by


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("n_salts", [1, 64, 1_000])
def test_adds_group_totals_without_duplicating_rows(spark, monkeypatch, n_salts):
    monkeypatch.setattr(tables, "shuffle_width", lambda spark: n_salts)
    df = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id < 2000, 0, id DIV 2) AS family"
    )
    result_df = with_group_totals(
        df, ["family"], {"n": (F.sum, lit(1)), "last": (F.max, "doc_id")}
    )
    expected = [(i, 2_000, 1_999) if i < 2_000 else (i, 2, i | 1) for i in range(3_000)]
    assert count_rows_by(result_df, "doc_id", "n", "last") == Counter(expected)


@pytest.mark.parametrize(("repeats", "n_repeated"), [(True, 2), (False, 1)])
def test_disambiguates_null_and_duplicate_ids_by_text(
    spark, no_broadcasts, repeats, n_repeated
):
    rows = [
        (1, "in"),
        (2, "out"),
        (2, "out"),
        (3, "in"),
        (3, "out"),
        (4, "in"),
        (4, "in"),
        (None, "in"),
        (None, "out"),
    ]
    docs = frame(spark, [Doc(*row) for row in rows])
    filtered_df = filter_kept_rows(
        docs,
        docs.select("doc_id", text_hash(), expr("text = 'in' AS kept")),
        repeats=repeats,
    )
    assert count_rows_by(filtered_df, "doc_id", "text") == {
        (1, "in"): 1,
        (3, "in"): 1,
        (4, "in"): n_repeated,
        (None, "in"): 1,
    }


def test_filtering_bucketed_documents_shuffles_only_ids(
    spark, no_broadcasts, tmp_path, capsys
):
    docs = spark.range(500).selectExpr(
        "string(id) AS text", "id AS doc_id", "id AS `odd name`"
    )
    buckets = IdBuckets.suited_to(docs, 1_100, bucket_bytes=100)
    folder = Folder(spark, str(tmp_path / "it's here"))
    buckets.write(folder, "docs", buckets.deal(docs))
    bucketed_df = buckets.read(folder, "docs", docs.schema)
    filtered_df = filter_kept_rows(
        bucketed_df,
        bucketed_df.select("doc_id", text_hash(), expr("doc_id % 3 > 0 AS kept")),
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "SelectedBucketsCount: 11 out of 11" in plan and not re.search(
        "(Exchange|Sort).*FileScan", plan, re.DOTALL
    )
    assert Counter(map(tuple, filtered_df.collect())) == {
        (str(i), i, i): 1 for i in range(500) if i % 3
    }
    assert folder.count("docs/*.parquet") == 11 and not spark.catalog.listTables(
        pattern="documents_*"
    )


def test_skips_bucketing_for_skewed_or_32_bit_ids(spark, no_broadcasts):
    for id_expr in ("if(id % 3 = 0, NULL, id)", "if(id % 3 = 0, 0, id)", "int(id)"):
        assert (
            IdBuckets.suited_to(
                spark.range(500).selectExpr(f"{id_expr} AS doc_id"), 1_000
            )
            is None
        )
