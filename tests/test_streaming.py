"""Streaming queries: any batching, repeated delivery and restarts give the batch result."""

from __future__ import annotations

import os

import pytest

from shelfrank.plans import sql as reference
from shelfrank.sources.tables import SCHEMAS
from shelfrank.streaming import comments, upserts
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _split(spark, table, source, parts):
    df = spark.read.parquet(table)
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        piece.write.parquet(os.path.join(source, f"part{i}"))
    return df


def test_compaction_stopped_half_way(spark, scratch_dir):
    folder, name = data_dir("odd"), "comment_stream_first_time"
    source, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    pieces = spark.read.parquet(f"{folder}/comment_detail.parquet").randomSplit([1.0] * 6, seed=5)

    def deliver(numbers, again=""):
        for i in numbers:
            pieces[i].write.parquet(os.path.join(source, f"p{i}{again}"))
        return comments.comment_stream_first_time(spark, os.path.join(source, "*"), state, files_per_batch=1)

    def live(log):
        return [os.path.basename(x) for x in upserts.live_folders(spark, f"{state}/{log}")[0]]

    before = sorted(deliver(range(3)).collect())
    batches = live("counts")
    assert len(batches) > 2
    comments.compact_first_times(spark, state, remove=False)
    assert len(live("counts")) == 1 and all(os.path.exists(f"{state}/counts/{x}") for x in batches)
    assert sorted(comments.stored_first_times(spark, state).collect()) == before
    # The stream goes on after the stop, and some comments come again.
    deliver(range(3, 6))
    assert_same_rows(deliver([0, 4], "-again"), folder, reference.load(name))
    for _ in range(2):
        comments.compact_first_times(spark, state)
        assert [x for x in os.listdir(f"{state}/counts") if not x.startswith(".")] == live("counts")
        assert len(live("counts")) == len(live("first_time")) == 1
        assert_same_rows(comments.stored_first_times(spark, state), folder, reference.load(name))


def test_compaction_leaves_folders_of_earlier_runs(spark, scratch_dir, monkeypatch):
    keys, schema = ["k"], "k int, v string"
    for number, v in enumerate("ab"):
        upserts.batch_writer(scratch_dir)(spark.createDataFrame([(1, v), (number + 2, v)], schema), number)
    monkeypatch.setattr(upserts, "_written", set())
    assert len(upserts.compact(spark, scratch_dir, keys, schema)) == 2
    assert sorted(tuple(x) for x in upserts.current_rows(spark, scratch_dir, keys, schema).collect()) == [(1, "b"), (2, "a"), (3, "b")]
    assert upserts.current_rows(spark, f"{scratch_dir}/none", keys, schema).count() == 0


def test_stream_state_is_kept_on_disk(spark, scratch_dir):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    rows = [(f"7_{n}", "JD", str(n), f"2026-10-0{n}", "7", None) for n in (3, 1, 2)]
    spark.createDataFrame(rows, SCHEMAS["comment_detail"]).write.parquet(f"{scratch_dir}/in")
    found = comments.comment_stream_first_time(spark, f"{scratch_dir}/in", f"{scratch_dir}/state")
    assert [(x.productID, x.first_comment_time, x.comments) for x in found.collect()] == [("7", "2026-10-01", 3)]
    for part in ("first_time", "counts"):
        with open(f"{scratch_dir}/state/checkpoint_{part}/offsets/0") as begun:
            assert "RocksDBStateStoreProvider" in begun.read()
    assert spark.conf.get(name) == before


def test_rows_in_state_are_not_counted(spark, scratch_dir, monkeypatch):
    name, seen = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", []
    before = spark.conf.get(name, None)
    monkeypatch.setattr(upserts, "batch_writer", lambda *_: lambda batch, number: seen.append((batch.sparkSession.conf.get(name), batch.count())))
    spark.createDataFrame([("7_1", "JD", "1", None, "7", None)], SCHEMAS["comment_detail"]).write.parquet(f"{scratch_dir}/in")
    updates = comments.identity_count_updates(comments.read_comment_stream(spark, f"{scratch_dir}/in"))
    upserts.run_to_end(updates, f"{scratch_dir}/log", f"{scratch_dir}/checkpoint")
    assert seen == [("false", 1)] and spark.conf.get(name, None) == before


def _deliver(spark, folder, *rows):
    """Made-up comments of product 7, given by row key and time."""
    comments_of_7 = [(key, "JD", None, time, "7", None) for key, time in rows]
    spark.createDataFrame(comments_of_7, SCHEMAS["comment_detail"]).coalesce(1).write.parquet(folder)


@pytest.mark.parametrize("begun_with_state", [False, True])
def test_first_times_need_no_state(spark, scratch_dir, begun_with_state):
    source, state = f"{scratch_dir}/in/*", f"{scratch_dir}/state"
    _deliver(spark, f"{scratch_dir}/in/1", ("a", "2026-10-03"), ("b", "2026-10-04"))
    if begun_with_state:
        rows = comments.comment_rows(comments.read_comment_stream(spark, source))
        upserts.run_to_end(comments.first_time_updates(rows), f"{state}/first_time", f"{state}/checkpoint_first_time")
    found = [comments.comment_stream_first_time(spark, source, state).collect()]
    # An older time, then a later one; both repeat a comment.
    for number, rows in enumerate(([("a", "2026-10-01")], [("b", "2026-10-09"), ("c", "2026-10-08")]), 2):
        _deliver(spark, f"{scratch_dir}/in/{number}", *rows)
        found.append(comments.comment_stream_first_time(spark, source, state).collect())
    assert [tuple(x) for y in found for x in y] == [(2, "7", "2026-10-03", 2), (2, "7", "2026-10-01", 2), (2, "7", "2026-10-01", 3)]
    assert os.path.exists(f"{state}/checkpoint_first_time/state") == begun_with_state
    comments.compact_first_times(spark, state)
    stored = comments.stored_first_times(spark, state)
    assert stored.collect() == found[-1]
    # A snapshot has each product once, so nothing is left to merge.
    assert "Aggregate" not in stored._jdf.queryExecution().toString()
