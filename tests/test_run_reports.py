"""Reports on program runs and feeds against a plain walk over the rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from hearthlog import jobs
from hearthlog.operators import  reconcile, requests, runs
from hearthlog.operators.health import feed_uptime, session_certainty
from hearthlog.profile import REQUEST_KINDS, Profile
from hearthlog.sources import listings, responses
from hearthlog.tables import pinned, read_table
from tests import plain

P = Profile()
FINE = Profile(scan_chunk_s=600)
EPOCH = dt.datetime(1970, 1, 1)
HOUR = 3600 * 10**6
DAY = 24 * HOUR


def us(at: dt.datetime) -> int:
    return round((at - EPOCH) / dt.timedelta(microseconds=1))


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def events(spark, request):
    rows = read_table(spark, request.getfixturevalue(request.param), "event_store")
    return rows.dropDuplicates(["appliance_id", "event", "timestamp"]).cache()


@pytest.fixture(scope="module")
def histories(events):
    found = defaultdict(list)
    for row in events.collect():
        found[row.appliance_id].append(row)
    return {appliance: sorted(rows, key=lambda r: (r.timestamp, r.event)) for appliance, rows in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_uptime_of_feeds(spark, request, folder):
    frames = read_table(spark, request.getfixturevalue(folder), "stream_frames")
    silent_week = spark.createDataFrame([(-1, "quiet", 0.0, ""), (-2, "quiet", 86400.0 * 3, ""), (-3, "quiet", 86400.0 * 3 + 120, ""), (-4, "once", 5.0, "")], frames.schema)
    frames = frames.union(silent_week)
    times = defaultdict(list)
    for r in frames.collect():
        times[r.feed_id].append(plain.micros(r.received_at))
    expected = {}
    for feed, rows in times.items():
        rows.sort()
        for day in range(rows[0] // DAY, rows[-1] // DAY + 1):
            expected[feed, day] = [0, 0, 0]
        for a, b in zip(rows, rows[1:]):
            silent = b - a > 120 * 10**6
            for day in range(a // DAY, b // DAY + 1):
                covered = min(b, day * DAY + DAY) - max(a, day * DAY)
                expected[feed, day][silent] += covered
                expected[feed, day][2] += silent and covered > 0
    got = {(r.feed_id, r.day.toordinal() - EPOCH.toordinal()): r for r in feed_uptime(frames, FINE).collect()}
    assert {key: [round(r.connected_seconds * 1e6), round(r.silent_seconds * 1e6), r.silences] for key, r in got.items()} == expected
    assert all(r.uptime == (None if not sum(expected[key][:2]) else pytest.approx(expected[key][0] / sum(expected[key][:2]))) for key, r in got.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_certainty_of_sessions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    frames, registry = read_table(spark, folder, "stream_frames"), listings.appliance_registry(read_table(spark, folder, "appliance_listings"))
    times, feeds = defaultdict(list), defaultdict(set)
    for r in frames.collect():
        times[r.feed_id].append(plain.micros(r.received_at))
    for r in registry.collect():
        feeds[r.appliance_id].add(r.feed_id)
    # Made-up sessions: at and around the rows of a feed, over days, before, after and without it.
    appliance, feed = next((a, f) for a in sorted(feeds) for f in feeds[a] if len(times[f]) > 50)
    rows = sorted(times[feed])
    edges = [rows[0] - DAY, rows[0] - 5, rows[0], rows[-1], rows[-1] + 120 * 10**6, rows[-1] + DAY]
    edges += [t + d for a, b in zip(rows, rows[1:]) if b - a > 120 * 10**6 for t in (a, b) for d in (-1, 0, 1, 120 * 10**6)][:80]
    spans = [(appliance, a, b) for i, a in enumerate(edges) for b in edges[i % 5 :: 5] if a <= b] + [("nowhere", 5, 9)]
    schema = "appliance_id string, session_id long, trigger_time timestamp, end_time timestamp"
    own = spark.createDataFrame([(a, i, EPOCH + dt.timedelta(microseconds=b), EPOCH + dt.timedelta(microseconds=c)) for i, (a, b, c) in enumerate(spans)], schema)
    expected, slack = {}, lambda us: us / 1e6 if us > 120 * 10**6 else 0.0
    for i, (name, since, until) in enumerate(spans):
        for f in feeds.get(name) or [None]:
            rows = sorted(times.get(f, []))
            silent = sum(max(0, min(b, until) - max(a, since)) for a, b in zip(rows, rows[1:]) if b - a > 120 * 10**6)
            before, after = [t for t in rows if t < since], [t for t in rows if t > until]
            expected[i, f] = (silent / 1e6 if f else None, slack(since - before[-1]) if before else None, slack(after[0] - until) if after else None)
    got = {(r.session_id, r.feed_id): (r.silent_seconds, r.start_slack, r.end_slack) for r in session_certainty(own, frames, registry, FINE).collect()}
    assert len(expected) > 100 and got == expected


def test_answers_to_planned_requests(spark, sf0001):
    answers = read_table(spark, sf0001, "api_responses")
    registry, support = listings.appliance_registry(read_table(spark, sf0001, "appliance_listings")), responses.program_support(answers)
    live = jobs.live_events(spark, sf0001)
    plan = pinned(requests.throttle_requests(requests.gate_requests(requests.derive_triggers(live), registry, support)))
    given, planned = defaultdict(list), defaultdict(set)
    for r in answers.collect():
        status, _, error = plain.wrap_body(r.body)
        outcome = "invalid" if status != "valid" else "data" if error is None else error.get("key", "invalid")
        given[r.appliance_id, r.request].append((r.received_at, r.response_id, outcome))
    rows = plan.collect()
    for r in rows:
        planned[r.appliance_id, r.request].add(us(r.timestamp))
    expected = Counter()
    for r in rows:
        at = us(r.timestamp)
        until = min((t for t in planned[r.appliance_id, r.request] if t > at), default=float("inf"))
        found = sorted(g for g in given[r.appliance_id, REQUEST_KINDS[r.request]] if at <= plain.micros(g[0]) < until)
        first = (plain.micros(found[0][0]), found[0][2]) if found else (None, None)
        expected[r.appliance_id, r.request, at, r.event, *first] += 1
    got = requests.follow_up_answers(plan, answers, FINE).collect()
    assert any(r.outcome for r in got)
    assert Counter((r.appliance_id, r.request, us(r.timestamp), r.event, r.answered_at and us(r.answered_at), r.outcome) for r in got) == expected
    assert all(r.wait_seconds == (r.answered_at and pytest.approx((r.answered_at - r.timestamp).total_seconds())) for r in got)


def test_copies_that_lost_or_changed_events(spark):
    # Made-up events: the second copy doesn't reach the third day.
    at = lambda day: dt.datetime(2025, 9, day, 12)
    one = [("a", "STATUS", at(1), '{"x":1,"y":2}'), ("a", "STATUS", at(2), '{"x":1.0}'), ("b", "STATUS", at(3), "{}"), ("b", "EVENT", at(2), "{}")]
    two = [("a", "STATUS", at(1), '{"y":2.00,"x":1}'), ("a", "STATUS", at(2), '{"x":"1"}')]
    three = [("a", "STATUS", at(1), '{"x":1e0,"y":2}'), ("a", "EVENT", at(3), "{}")]
    table = lambda rows: spark.createDataFrame(rows, "appliance_id string, event string, timestamp timestamp, data_json string")
    got = reconcile.reconcile_event_copies({"one": table(one), "two": table(two), "three": table(three)}).collect()
    assert {tuple(r) for r in got} == {
        ("a", "STATUS", at(2), True, True, None, 2), ("b", "STATUS", at(3), True, None, False, 1),
        ("b", "EVENT", at(2), True, False, None, 1), ("a", "EVENT", at(3), False, None, True, 1)}


def test_all_copies_of_the_tables(spark, sf001):
    copies = {"in_store": {}, "in_archive": {}, "in_capture": {}}
    for r in read_table(spark, sf001, "event_store").collect():
        copies["in_store"][r.appliance_id, r.event, us(r.timestamp)] = json.loads(r.data_json)
    for r in jobs.dedupe_events(spark, sf001).collect():
        copies["in_archive"][r.appliance_id, r.event, us(r.timestamp)] = json.loads(r.data_json)
    for r in jobs.live_events(spark, sf001).collect():
        copies["in_capture"][r.appliance_id, r.event, us(r.timestamp)] = json.loads(r.data_json)
    days = {name: {key[2] // DAY for key in rows} for name, rows in copies.items()}
    expected = {}
    for key in {key for rows in copies.values() for key in rows}:
        holds = tuple(key in rows if key[2] // DAY in days[name] else None for name, rows in copies.items())
        payloads = len({json.dumps(rows[key], sort_keys=True) for rows in copies.values() if key in rows})
        if False in holds or payloads > 1:
            expected[key] = (*holds, payloads)
    got = {(r.appliance_id, r.event, us(r.timestamp)): tuple(r)[3:] for r in jobs.reconcile_event_copies(spark, sf001).collect()}
    assert expected and got == expected


def test_changed_sessions_are_counted_one_by_one(spark):
    at = dt.datetime(2025, 9, 1)
    table = lambda programs: spark.createDataFrame([("a", i, at, at, at, p) for i, p in enumerate(programs)], "appliance_id string, session_id long, trigger_time timestamp, start_time timestamp, end_time timestamp, program string")
    got = reconcile.session_changes(table(["x", "x", None, "Y", "z"]), table(["x", None, "y", "z", "z", "z"])).collect()
    assert Counter((r.program, r.change) for r in got) == {("x", "removed"): 1, ("Y", "removed"): 1, ("y", "added"): 1, ("z", "added"): 2}
