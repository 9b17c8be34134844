"""Tests for raw exports, the prepared CSV file and job output directories. The corrupt records are synthetic."""

import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from propensity.plans import ingestion
from propensity.schema import EXPORT_FIELDS, PREPARED_FIELDS
from propensity.sources.csv_files import read_csv
from propensity.sources.folders import Folder
from propensity.sources.progress import Progress
from tests.comparing import assert_same_rows

HEADER = ",".join(EXPORT_FIELDS)


def test_csv_schema_inference_ignores_null_marker(spark, tmp_path):
    (tmp_path / "any.csv").write_bytes(b"a,b\r\nTRUE,N/A\r\nFALSE,2.5\r\n")
    df = read_csv(spark, str(tmp_path), line_end=None)
    assert (df.dtypes, df.collect()) == (
        [("a", "boolean"), ("b", "double")],
        [(True, None), (False, 2.5)],
    )


def test_csv_sink_overwrites_output_and_writes_header_to_every_file(
    spark, small, awkward, tmp_path
):
    ingestion.csv_sink(spark, awkward, str(tmp_path))
    assert (
        ingestion.csv_sink(spark, small, str(tmp_path)).count()
        == pq.read_metadata(f"{small}/web_sessions.parquet").num_rows
    )
    assert {
        path.read_text().partition("\n")[0] for path in tmp_path.glob("prepared/*.csv")
    } == {",".join(PREPARED_FIELDS)}


def test_merge_exports_is_idempotent(spark, awkward, tmp_path):
    first_df = ingestion.merge_exports(spark, awkward, str(tmp_path))
    assert_same_rows(
        ingestion.merge_exports(spark, awkward, str(tmp_path)).toArrow(),
        first_df.toArrow(),
    )


def test_write_does_not_overwrite_non_table_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "draft.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).write("report", spark.range(1))
    assert (tmp_path / "report" / "draft.txt").read_text() == "keep me"


def test_stale_checkpoint_is_invalidated_before_its_files_are_overwritten(
    spark, tmp_path
):
    old_progress, new_progress = (
        Progress(Folder(spark, str(tmp_path))).within("study", inputs)
        for inputs in ("old", "new")
    )
    assert (
        old_progress.once("model", lambda: 1)
        == old_progress.once("model", lambda: 2)
        == 1
    )
    with pytest.raises(ZeroDivisionError):
        new_progress.once("model", lambda: 1 / 0)
    assert old_progress.once("model", lambda: 3) == 3
