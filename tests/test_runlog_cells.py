"""Run-log and wide-column queries against reference SQL and brute force."""

from __future__ import annotations

import struct

import pyarrow.parquet as pq
import pytest

from shelfrank.plans import cell_jobs, runlog_jobs
from shelfrank.plans import sql as reference
from tests.compare import assert_same_rows, normalised
from tests.conftest import data_dir

SQL_QUERIES = {
    "run_status": runlog_jobs.run_status_job,
    "pending_platforms": runlog_jobs.pending_platforms_job,
    "latest_submission": runlog_jobs.latest_submission_job,
    "last_success": runlog_jobs.last_success_job,
    "run_coverage": runlog_jobs.run_coverage_job,
    "cell_filter_scan": cell_jobs.cell_filter_scan_job,
    "filtered_row_count": cell_jobs.filtered_row_count_job,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_QUERIES))
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    assert_same_rows(SQL_QUERIES[name](spark, folder), folder, reference.load(name))


def _newest_cells(folder):
    rows = pq.read_table(f"{folder}/wide_cells.parquet").to_pylist()
    newest = {}
    for r in rows:
        k = (r["rowkey"], r["family"], r["qualifier"])
        if k not in newest or r["ts"] > newest[k][0]:
            newest[k] = (r["ts"], r["value"])
    return {r["rowkey"] for r in rows}, newest


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_row_cell_values_brute_force(spark, tables):
    folder = data_dir(tables)
    keys, newest = _newest_cells(folder)
    by_key = {k: [] for k in keys}
    for (key, fam, qual), (_, value) in newest.items():
        by_key[key].append((fam.encode(), qual.encode(), "NULL" if value is None else value.decode("utf-8", "replace")))
    expected = [(k, tuple(v for _, _, v in sorted(cs))) for k, cs in by_key.items()]
    got = cell_jobs.row_cell_values_job(spark, folder).collect()
    assert normalised(got) == normalised(expected)


def test_wide_table_can_be_stored(spark, scratch_dir):
    scan = cell_jobs.wide_table_scan_job(spark, data_dir("sf0.001"))
    scan.write.parquet(f"{scratch_dir}/wide")
    stored = scan.sparkSession.read.parquet(f"{scratch_dir}/wide")
    assert {"downloadTime", "DownloadTime"} <= set(stored.columns)
    assert stored.where("DownloadTime is not null").count() > 0
