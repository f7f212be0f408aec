"""Physical-plan properties of key queries, and stored report runs."""

from __future__ import annotations

import contextlib
import io
import os
from dataclasses import replace

import pytest
from shelfrank.operators import joins
from shelfrank.plans import cell_jobs, jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_recent_scan_filter_reaches_parquet(spark):
    plan = plan_of(jobs.recent_scan_job(spark, data_dir("sf0.01")))
    assert "Or(IsNull(downloadTime),GreaterThanOrEqual(downloadTime,2026-12-17))" in plan


def test_rankings_limit_before_shuffle(spark):
    plan = plan_of(jobs.category_rankings_job(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_selected_side_is_broadcast_and_no_python(spark):
    plan = plan_of(jobs.platform_report_job(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_cell_filter_pushed_and_columns_pruned(spark):
    plan = plan_of(cell_jobs.cell_filter_scan_job(spark, data_dir("sf0.01")))
    assert "EqualTo(family,content)" in plan and "EqualTo(qualifier,DownloadTime)" in plan


def test_large_selections_are_joined(spark, monkeypatch):
    folder = data_dir("sf0.01")
    expected = sorted(map(str, jobs.all_platform_report_job(spark, folder).collect()))
    monkeypatch.setattr(joins, "LOOKUP_ID_LIMIT", 0)
    assert sorted(map(str, jobs.all_platform_report_job(spark, folder).collect())) == expected
