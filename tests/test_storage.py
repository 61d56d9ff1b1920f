"""Writing jobs: idempotent loads, the archive round trip, incremental session
refresh and the relational sink."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from hearthlog.functions import scan
from hearthlog.plans import store
from hearthlog.sources import archive
from hearthlog.tables import ARCHIVE_LINES, EVENT_STORE, new_work_dir, read_table


def _table(spark, sf001, purpose):
    work = new_work_dir(spark, purpose)
    table = store.EventTable(spark, os.path.join(work, "events"))
    table.replace_all(read_table(spark, sf001, EVENT_STORE), batch=0)
    return table, work


def _keys(df):
    return Counter((r.appliance_id, r.event, r.timestamp) for r in df.select(*store.KEY).collect())


def _envelope_bag(df):
    def norm(text):
        if text is None:
            return None
        value = json.loads(text)
        return None if value in (None, {}) else json.dumps(value, sort_keys=True)

    return Counter(
        (r.appliance_id, r.event, r.timestamp, norm(r.data), norm(r.error))
        for r in df.select("appliance_id", "event", "timestamp", "data", "error").collect()
    )


def test_archive_round_trip(spark, sf001):
    lines = read_table(spark, sf001, ARCHIVE_LINES)
    envelopes = archive.archive_envelopes(lines)
    root = os.path.join(new_work_dir(spark, "test-archive"), "archive")
    store.write_event_archive(envelopes, root, 0)
    # Writing a replayed batch again must not duplicate its lines.
    store.write_event_archive(envelopes, root, 0)
    back = archive.read_event_log(store.read_archive_files(spark, root))
    original = archive.read_event_log(lines)
    assert back.count() == original.count()
    assert _envelope_bag(back) == _envelope_bag(original)
    days = {os.path.basename(os.path.dirname(f)) for f in back.select("file_name").distinct().toPandas().file_name}
    assert all(d.startswith("day=") for d in days) and len(days) > 1


def test_refresh_rewrites_only_the_parts_of_touched_appliances(spark, sf0001):
    events = read_table(spark, sf0001, EVENT_STORE).where("appliance_id != ''").cache()
    appliance = events.groupBy("appliance_id").count().orderBy(F.desc("count")).first().appliance_id
    sessions = store.SessionTable(spark, os.path.join(new_work_dir(spark, "test-sessions"), "sessions"))
    latest = F.col("appliance_id") == appliance
    middle = events.where(latest).selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    before = store.refresh_sessions(events.where(~latest | (F.col("timestamp") < middle)), sessions).count()
    after = store.refresh_touched_sessions(events, events.where(latest), sessions)
    part = events.where(latest).select(store.hash_part("appliance_id")).first()[0]
    assert {p for p, version in sessions.newest().items() if version == 1} == {part} and len(sessions.newest()) == store.HASH_PARTS
    rows = lambda df: Counter(map(str, df.select(*store.SESSION_COLUMNS, "session_details").collect()))
    assert rows(after) == rows(store.session_table_rows(events)) and after.count() > before
    assert rows(store.refresh_touched_sessions(events, events.limit(0), sessions)) == rows(after) and sessions.current_version() == 1


def test_only_touched_days_are_read(spark, sf0001):
    table, _ = _table(spark, sf0001, "test-days")
    row = table.read().orderBy("timestamp").limit(1)
    new = table.new_rows(row, 1)
    plan = new._jdf.queryExecution().executedPlan().toString()
    day = row.first().timestamp.date().isoformat()
    assert f"= {day})" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert new.count() == 0


def test_payloads_are_dealt_out_before_a_task_sorts_them(spark):
    row = ("a", "EVENT", datetime(2025, 9, 1), {"k": "v"}, '{"k":"v"}')
    events = spark.createDataFrame([row], store.EVENT_SCHEMA)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first = plan(store.first_arrivals(events.withColumn("_arr0", F.lit(1)), 1))
    dealt = [i for i, line in enumerate(first) if "RebalancePartitions" in line]
    assert dealt and dealt[0] > next(i for i, line in enumerate(first) if "Aggregate" in line)
    assert "RebalancePartitions" in plan(store.by_day(events, 0))[0]


def test_large_tables_are_dealt_out_by_their_number_of_rows(spark, monkeypatch):
    # Made-up runs of three appliances: an event a minute, a program change every 20 events, some events twice.
    start = datetime(2025, 9, 1).timestamp()
    payload = lambda i: {"BSH.Common.Root.ActiveProgram": f"Dishcare.Program.P{i // 20 % 3}", "step": str(i)}
    row = lambda a, i: (a, "NOTIFY", datetime.fromtimestamp(start + 60 * i), payload(i), json.dumps(payload(i)))
    events = spark.createDataFrame([row(a, i) for a in "abc" for i in range(100)], store.EVENT_SCHEMA).localCheckpoint()
    arrived = events.withColumn("_arr0", F.lit(1)).union(events.withColumn("data_json", F.lit("{}")).withColumn("_arr0", F.lit(2)))
    bag = lambda df: Counter(map(str, df.collect()))
    sessions = bag(store.session_table_rows(events))
    monkeypatch.setattr(scan, "ROWS_PER_PART", 9)
    parts = scan.parts_for(events)
    table, first = store.session_table_rows(events), store.first_arrivals(arrived, 1, parts)
    dealt = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count(f", {parts}\n")
    assert parts == 34 and dealt(table) >= 8 and dealt(first) == 2
    assert len(sessions) > 3 and bag(table) == sessions and bag(first) == bag(events)
