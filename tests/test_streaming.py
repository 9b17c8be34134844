"""Tests that streaming results match batch results regardless of arrival order, restarts or crashes."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from propensity.cli import discover_jobs
from propensity.plans import trees
from propensity.plans.ingestion import csv_scan
from propensity.sources.tables import read_sessions
from propensity.statements import get_sql_statements
from propensity.streaming.monitoring import daily_profile
from tests.comparing import assert_same_rows, run_sql


def test_daily_profile_uses_utc_days_for_timezone_aware_timestamps(spark, awkward):
    micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ended_at)"
    tz_aware_df = read_sessions(spark, awkward).selectExpr(
        "* EXCEPT (ended_at)", f"timestamp_micros({micros}) AS ended_at"
    )
    assert_same_rows(
        daily_profile(tz_aware_df).toArrow(),
        run_sql(get_sql_statements()["stream_daily_profile"], awkward),
    )
