"""Small reports against a plain count over the rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from hearthlog import jobs
from hearthlog.profile import EVENT_KINDS
from hearthlog.tables import read_table
from tests import plain


def usable_listings(spark, folder):
    """feed -> its usable listings in order, each as {appliance: type}."""
    found = defaultdict(list)
    for r in sorted(read_table(spark, folder, "appliance_listings").collect(), key=lambda r: (r.received_at, r.listing_id)):
        status, data, _ = plain.wrap_body(r.body)
        if status == "valid" and isinstance(data, dict) and isinstance(data.get("homeappliances"), list):
            found[r.feed_id].append((r.listing_id, {a["haId"]: a["type"] for a in reversed(data["homeappliances"])}))
    return found


def test_request_outcomes(spark, odd):
    expected = defaultdict(list)
    for r in read_table(spark, odd, "api_responses").collect():
        status, _, error = plain.wrap_body(r.body)
        expected[r.request, "invalid" if status != "valid" else "data" if error is None else error.get("key", "invalid")].append(r.appliance_id)
    got = {(r.request, r.outcome): (r.answers, r.appliances) for r in jobs.request_outcomes(spark, odd).collect()}
    assert got == {key: (len(ids), len(set(ids))) for key, ids in expected.items()}


def test_changes_of_the_registry(spark, sf001):
    expected = set()
    for feed, listings in usable_listings(spark, sf001).items():
        before = {}
        for listing, now in listings:
            expected |= {(feed, listing, a, "added") for a in now.keys() - before} | {(feed, listing, a, "removed") for a in before.keys() - now}
            before = now
    got = {(r.feed_id, r.listing_id, r.appliance_id, r.change) for r in jobs.registry_changes(spark, sf001).collect()}
    assert got == expected and any(change == "removed" or change == "added" for *_, change in got)


def test_unregistered_appliances(spark, sf001):
    registered = {a for listings in usable_listings(spark, sf001).values() for a in listings[-1][1]}
    seen = defaultdict(list)
    for r in read_table(spark, sf001, "event_store").where("appliance_id != ''").collect():
        seen[r.appliance_id].append(r.timestamp)
    got = {r.appliance_id: (r.first_seen, r.last_seen, r.events) for r in jobs.unregistered_appliances(spark, sf001).collect()}
    assert got == {a: (min(t), max(t), len(t)) for a, t in seen.items() if a not in registered}


def test_counts_and_health_of_feeds(spark, sf001):
    listings = usable_listings(spark, sf001)
    counts = Counter({(a, kind): 0 for feed in listings.values() for a in feed[-1][1] for kind in EVENT_KINDS if kind != "KEEP-ALIVE"} | {(None, "KEEP-ALIVE"): 0})
    last = {}
    for r in read_table(spark, sf001, "stream_frames").collect():
        last[r.feed_id] = max(last.get(r.feed_id, r.received_at), r.received_at)
        for _, status, event, appliance, _ in plain.decode_chunk(r.frame):
            if status == "valid":
                counts[None if event == "KEEP-ALIVE" else appliance, event] += 1
    for r in read_table(spark, sf001, "api_responses").where("request != 'AVAILABLE-PROGRAMS'").collect():
        if plain.wrap_body(r.body)[0] == "valid":
            counts[r.appliance_id, f"{r.request}-REQUEST"] += 1
    assert {(r.appliance_id, r.event): r.n for r in jobs.event_counts(spark, sf001).collect()} == dict(counts)
    assert 0 in counts.values()
    now = max(last.values()) + 10
    feeds = last.keys() | {r.feed_id for r in read_table(spark, sf001, "appliance_listings").collect()}
    got = {r.feed_id: (r.last_frame_age_s, r.n_appliances) for r in jobs.feed_health(spark, sf001, now).collect()}
    assert got == {f: (now - last[f] if f in last else -1.0, len(listings[f][-1][1]) if f in listings else 0) for f in feeds}


def test_conflicts_and_classes_of_archive_lines(spark, sf001):
    copies, classes = defaultdict(list), {}
    for r in sorted(read_table(spark, sf001, "archive_lines").collect(), key=lambda r: (r.file_name, r.line_no)):
        status, e = plain.parse_line(r.line)
        if status == "valid":
            classes[r.line_id] = (e["event"], e["event"].endswith("-REQUEST"), (e["error"] or {}).get("key"))
            try:
                copies[e["appliance_id"] or "", e["event"], plain.micros(e["timestamp"])].append((r.line_id, json.dumps(plain.flatten(e), sort_keys=True)))
            except plain.Rejected:
                pass
    assert {r.line_id: tuple(r)[1:] for r in jobs.classify_envelopes(spark, sf001).collect()} == classes
    got = {(r.appliance_id, r.event, r.us): (r.copies, r.distinct_payloads, r.first_line_id)
           for r in jobs.duplicate_conflicts(spark, sf001).selectExpr("*", "unix_micros(timestamp) AS us").collect()}
    assert got == {key: (len(rows), len({p for _, p in rows}), rows[0][0]) for key, rows in copies.items() if len(rows) > 1}
