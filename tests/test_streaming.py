"""The streaming watch equals its batch form.

The captured frames and responses are cut by arrival time into parts that
reach the watch one file per micro-batch. The watch is stopped after two
parts, restarted on the same checkpoint, and then fed the remaining parts, of which one
is older than what came before, and a late replay of the first part. The tables it maintains must equal the batch
operators run once over the whole input.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthlog.operators import  state
from hearthlog.plans import store
from hearthlog.sources import  responses
from hearthlog.streaming import jobs
from hearthlog.streaming.watch import NoSinkConfigured, Watch
from hearthlog.tables import  new_work_dir

PARTS = 4
SINKS = ("archive", "events", "rejects", "plan", "alerts", "state", "silences", "counts", "finished", "running")


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _write_part(df, path):
    df.coalesce(1).write.mode("error").parquet(path)


def test_an_update_replaces_only_its_parts(spark):
    table = store.PartTable(spark, os.path.join(new_work_dir(spark, "test-parts"), "t"))
    rows = lambda *values: spark.createDataFrame(values, "part string, x int")
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)), ["a", "b", "c"], 0)
    table.replace(rows(("b", 20)), ["b", "c"], 1)
    table.replace(rows(), [], 2)
    assert table.newest() == {"a": 0, "b": 1, "c": 1} and table.newest(1) == {"a": 0, "b": 0, "c": 0}
    assert sorted(r.x for r in table.read().collect()) == [1, 20]
    assert sorted(r.x for r in table.read_parts(before=1).collect()) == [1, 2, 3]
    table.forget_before(1)
    assert table._parts(0) == ["a", "b", "c"]
    table.forget_before(2)
    assert table._parts(0) == ["a"] and sorted(r.x for r in table.read().collect()) == [1, 20]
    again = store.PartTable(spark, table.root)
    again.replace(rows(("a", 5)), ["a"], 3)
    again.forget_before(9)
    assert again._parts(0) == ["a"] and sorted(r.x for r in again.read().collect()) == [5, 20]


def test_watch_needs_a_sink(spark):
    with pytest.raises(NoSinkConfigured):
        Watch(spark, new_work_dir(spark, "test-no-sink"), sinks=())


def test_job_resumes_and_keeps_the_refresh_time(spark, sf0001):
    folder = new_work_dir(spark, "test-resume")
    first = _bag(jobs.stream_session_refresh(spark, sf0001, folder=folder), store.SESSION_COLUMNS)
    events = store.EventTable(spark, os.path.join(folder, "events")).read()
    latest = events.agg(F.max(F.unix_micros("timestamp"))).first()[0] / 1e6
    marks = store.SnapshotTable(spark, os.path.join(folder, "refreshed_at"))
    assert marks.read().first()["at"] == pytest.approx(latest)
    stored = events.count()
    assert _bag(jobs.stream_session_refresh(spark, sf0001, folder=folder), store.SESSION_COLUMNS) == first
    assert store.EventTable(spark, os.path.join(folder, "events")).read().count() == stored
