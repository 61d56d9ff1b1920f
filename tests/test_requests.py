"""Follow-up requests checked against a plain sequential fold.

The throttle keeps a throttled request only when at least 300 s have passed
since the last kept request of its type for the appliance; unthrottled
requests always pass and reset that clock. The Spark version splits the fold
at natural resets and time chunks; these tests replay the fold one request at
a time in Python over the whole sf0.01 tables and compare.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthlog import jobs
from hearthlog.operators import requests
from hearthlog.profile import REQUEST_TYPES, Profile
from tests.test_golden import BASE, PROGRESS, WASHER, connected, events

P = Profile()
FINE = Profile(scan_chunk_s=600)
THROTTLE_US = 300_000_000


def micros(ts: dt.datetime) -> int:
    delta = ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def fold(rows):
    """rows: (appliance, request, micros, tie, event, throttled). Returns the
    kept ones as a Counter of (appliance, request, micros, event)."""
    last = {}
    kept = Counter()
    for app, req, us, _tie, event, throttled in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4] or "")):
        prev = last.get((app, req))
        if not throttled or prev is None or us - prev >= THROTTLE_US:
            last[(app, req)] = us
            kept[(app, req, us, event)] += 1
    return kept


def triggers_of(kind: str, data: dict, profile: Profile = P):
    """Plain restatement of the trigger rule: (request, throttled) pairs."""
    if kind in ("CONNECTED", "PAIRED"):
        return [(r, False) for r in REQUEST_TYPES]
    if kind in ("NOTIFY", "EVENT"):
        return [("status", True)]
    if kind == "STATUS" and data.get(profile.operation_state) == profile.run_state:
        return [("settings", False), ("active_program", False)]
    if kind == "STATUS" and data.get(profile.local_control) is False:
        return [("active_program", True), ("selected_program", True)]
    return []


def kept_of(df, ts_col="timestamp"):
    return Counter((r.appliance_id, r.request, micros(r[ts_col]), r.event) for r in df.collect())


@pytest.mark.parametrize("profile", [P, FINE], ids=["day-chunks", "fine-chunks"])
def test_throttle_matches_sequential_fold(spark, sf001, profile):
    gated = jobs.gate_requests(spark, sf001).where(F.col("verdict") == "kept")
    rows = [(r.appliance_id, r.request, micros(r.timestamp), 1, r.event, r.throttled) for r in gated.collect()]
    expected = fold(rows)
    got = kept_of(requests.throttle_requests(jobs.gate_requests(spark, sf001), profile))
    assert got == expected
    assert sum(expected.values()) < len(rows)


@pytest.mark.parametrize("extra,expected", [
    ([], [0, 400, 700]),
    ([connected(WASHER, BASE + 350)], [0, 350, 700]),
], ids=["throttle-only", "unthrottled-resets-clock"])
def test_throttle_edge_cases(spark, extra, expected):
    rows = [(WASHER, "NOTIFY", BASE + t, {PROGRESS: t % 100}) for t in (0, 200, 400, 600, 700)] + extra
    triggers = requests.derive_triggers(events(spark, rows), P)
    for profile in (P, Profile(scan_chunk_s=100)):
        kept = requests.throttle(triggers, profile).where(F.col("request") == "status")
        got = sorted(micros(r.timestamp) // 1_000_000 - BASE for r in kept.collect())
        assert got == expected


def test_local_control_needs_boolean_false(spark):
    rows = [
        (WASHER, "STATUS", BASE, {P.local_control: False}),
        (WASHER, "STATUS", BASE + 1000, {P.local_control: "false"}),
        (WASHER, "STATUS", BASE + 2000, {P.local_control: True}),
        (WASHER, "STATUS", BASE + 3000, {P.operation_state: P.run_state, P.local_control: False}),
    ]
    got = sorted((micros(r.timestamp) // 1_000_000 - BASE, r.request, r.throttled)
                 for r in requests.derive_triggers(events(spark, rows), P).collect())
    assert got == [
        (0, "active_program", True), (0, "selected_program", True),
        (3000, "active_program", False), (3000, "settings", False),
    ]


@pytest.mark.parametrize("chunk", [60, 250, 600, 3600])
def test_dense_segment_split_over_chunks(spark, chunk):
    # One made-up appliance reporting every 7 to 13 s for three hours: a single
    # throttle segment spanning many chunks.
    offsets, t = [], 0
    while t < 3 * 3600:
        offsets.append(t)
        t += 7 + (t * 7919) % 7
    rows = [(WASHER, "NOTIFY", BASE + t, {PROGRESS: t % 100}) for t in offsets]
    triggers = requests.derive_triggers(events(spark, rows), P)
    expected = fold([(WASHER, "status", (BASE + t) * 1_000_000, 1, "NOTIFY", True) for t in offsets])
    got = Counter((r.appliance_id, r.request, micros(r.timestamp), r.event)
                  for r in requests.throttle(triggers, Profile(scan_chunk_s=chunk)).collect())
    assert got == expected
    assert sum(expected.values()) >= 30
