"""Reports on the fleet and the archive against plain counts over rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from hearthlog import jobs
from hearthlog.profile import Profile
from hearthlog.tables import read_table
from tests import plain

P = Profile()
DAY = dt.timedelta(days=1)


def seconds(end, start):
    return (end - start) / dt.timedelta(seconds=1)


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_table(spark, sf001, "event_store").cache()


@pytest.fixture(scope="module")
def rows(events):
    return events.collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_damage_and_traffic_of_the_archive(spark, request, folder):
    folder = request.getfixturevalue(folder)
    damage, seen, peak = defaultdict(Counter), set(), {}
    daily, traffic = defaultdict(set), Counter()
    for r in sorted(read_table(spark, folder, "archive_lines").collect(), key=lambda r: (r.file_name, r.line_no)):
        status, e = plain.parse_line(r.line)
        found = damage[r.file_name]
        found.update(["lines"] + [status] * (status != "valid") + ["repeated"] * ((r.file_name, r.line) in seen))
        seen.add((r.file_name, r.line))
        if not e:
            continue
        day = dt.datetime.fromtimestamp(e["timestamp"], dt.UTC).date()
        if e["appliance_id"] is not None:
            daily[day].add(e["appliance_id"])
        traffic[None if e["event"] == "KEEP-ALIVE" else e["appliance_id"]] += 1
        found["misfiled"] += not r.file_name.endswith(f"{day}.jsonl")
        found["out_of_order"] += e["timestamp"] < peak.get(r.file_name, e["timestamp"])
        peak[r.file_name] = max(peak.get(r.file_name, e["timestamp"]), e["timestamp"])
        try:
            plain.flatten(e)
        except plain.Rejected:
            found["bad_payload"] += 1
    got = {r.file_name: {k: v for k, v in r.asDict().items() if k != "file_name" and v} for r in jobs.archive_quality_report(spark, folder).collect()}
    assert got == {name: {k: v for k, v in found.items() if v} for name, found in damage.items()}
    assert {r.day: r.est_appliances for r in jobs.approx_daily_active_appliances(spark, folder).collect()} == pytest.approx({day: len(ids) for day, ids in daily.items()}, rel=0.05)
    total = sum(traffic.values())
    assert {r.appliance_id: r.est_envelopes for r in jobs.approx_heavy_appliances(spark, folder).collect()} == {a: n for a, n in traffic.items() if n > total / 100}
