"""Near copies of arriving documents against all pairs."""

from __future__ import annotations

import pytest

from shelfrank.operators import duplicate_index


def batch_of(line_no):
    return {1: 1, 2: 2, 0: 3}[line_no % 3]


def test_only_needed_folders_are_read(spark, scratch_dir, monkeypatch):
    index = f"{scratch_dir}/index"
    docs = lambda *rows: spark.createDataFrame(rows, "file_name string, line_no long, fingerprint long")
    duplicate_index.check_batch(docs(*(("a", k, k * 0x9E3779B97F4A7C1) for k in range(1, 8))), index, 1)
    seen = []
    neighbours = duplicate_index._neighbours
    monkeypatch.setattr(duplicate_index, "_neighbours", lambda new, known, *x: seen.append(known) or neighbours(new, known, *x))
    found = duplicate_index.check_batch(docs(("b", 1, 0x9E3779B97F4A7C1 ^ 5)), index, 2).collect()
    assert [(x.matches, x.match_file, x.match_line, x.distance) for x in found] == [(1, "a", 1, 2)]
    folders = {x.folder for x in seen[1].select("folder").distinct().collect()}
    assert folders <= {x.folder for x in seen[0].select("folder").distinct().collect()} and len(folders) <= 20
    assert duplicate_index.check_batch(docs(("b", 1, 1)).limit(0), index, 3).count() == 0


def test_pairs_of_a_batch_are_searched_once(spark, scratch_dir, monkeypatch):
    docs = spark.createDataFrame([("a", 1, 8), ("a", 2, 9), ("b", 1, 8)], "file_name string, line_no long, fingerprint long")
    plans = []
    earlier = duplicate_index._earlier_in_batch
    monkeypatch.setattr(
        duplicate_index, "_earlier_in_batch", lambda docs, pairs: plans.append(pairs._jdf.queryExecution().toString()) or earlier(docs, pairs)
    )
    found = duplicate_index.check_batch(docs, f"{scratch_dir}/index", 1).collect()
    assert sorted((x.file_name, x.line_no, x.matches, x.match_line, x.distance) for x in found) == [
        ("a", 1, 0, None, None), ("a", 2, 1, 1, 1), ("b", 1, 2, 1, 0)
    ]
    # The pairs are read several times, so they are stored, not joined anew each time.
    assert len(plans) == 1 and "Join" not in plans[0]
