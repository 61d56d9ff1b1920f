"""Ingest operators against plain-Python restatements of their rules."""

import json
import os

import pytest

from hearthlog.operators import flatten
from hearthlog.sources import archive, frames, listings, responses
from hearthlog.sources.feeds import reject_malformed
from hearthlog.tables import read_table
from tests import plain


def _json(text):
    return None if text is None else json.loads(text)


def test_read_event_log_matches_plain_rules(spark, sf001):
    lines = read_table(spark, sf001, "archive_lines")
    got = {r.line_id: r for r in archive.read_event_log(lines).collect()}
    expected = {}
    for r in lines.collect():
        status, env = plain.parse_line(r.line)
        if status == "valid":
            expected[r.line_id] = env
    assert set(got) == set(expected)
    for line_id, env in expected.items():
        row = got[line_id]
        assert row.appliance_id == env["appliance_id"]
        assert row.event == env["event"]
        assert row.timestamp == env["timestamp"]
        assert _json(row.data) == env["data"]
        assert _json(row.error) == env["error"]


def test_archive_rejects_are_the_unparsable_lines(spark, sf001):
    lines = read_table(spark, sf001, "archive_lines")
    got = {r.source_id for r in archive.judged_lines(lines).where("reason = 'unparsable'").collect()}
    expected = {r.line_id for r in lines.collect() if plain.parse_line(r.line)[0] == "unparsable"}
    assert got == expected and got


def test_flatten_matches_plain_rules(spark, sf001):
    lines = read_table(spark, sf001, "archive_lines")
    env = archive.archive_envelopes(lines)
    got = {}
    for r in flatten.flatten_payload(env).collect():
        got.setdefault(r.line_id, {})[r.key] = (r.value_text, _json(r.value_json))
    rejected = {r.source_id for r in reject_malformed(lines, None, None, None).where("reason = 'bad_payload'").collect()}
    n_checked = 0
    for r in lines.collect():
        status, e = plain.parse_line(r.line)
        if status != "valid":
            continue
        try:
            flat = plain.flatten(e)
        except plain.Rejected:
            assert r.line_id in rejected
            continue
        assert r.line_id not in rejected
        have = got.get(r.line_id, {})
        assert set(have) == set(flat)
        for k, v in flat.items():
            assert have[k][1] == v
            assert have[k][0] == plain.value_text(v)
        n_checked += 1
    assert n_checked > 1000


def test_event_rows_round_to_the_microsecond(spark, sf001):
    lines = read_table(spark, sf001, "archive_lines")
    rows = flatten.to_event_rows(archive.archive_envelopes(lines)).selectExpr("line_id", "unix_micros(timestamp) AS us")
    env = {r.line_id: r.timestamp for r in archive.read_event_log(lines).collect()}
    for r in rows.collect():
        assert r.us == plain.micros(env[r.line_id])


ODD_CHUNKS = [
    # Made-up chunks for the test: CRLF, a space after each colon, a trailing
    # space after the kind, a comment line, two frames in one chunk, a frame
    # without an event line, a keep-alive and a data line that is not JSON.
    "event:NOTIFY\r\ndata:{\"items\": [{\"key\": \"a\", \"value\": 1}]}\r\nid:APP-1\r\n\r\n",
    "data: {\"items\": []}\nevent: STATUS \nid: APP-2\n\n",
    ":comment\nevent:EVENT\ndata:{\"items\": [{\"key\": \"x.Event.y\", \"value\": null}]}\nid:APP-1\n\n",
    "event:STATUS\ndata:{\"items\": []}\nid:APP-1\n\nevent:NOTIFY\ndata:{\"items\": []}\nid:APP-3\n\n",
    "evnt: NOTIFY\ndata:{}\nid:APP-1\n\n",
    "event: KEEP-ALIVE\ndata:\n\n",
    "event:NOTIFY\ndata:{\"items\": [\nid:APP-1\n\n",
]


def test_decode_frames_handles_odd_chunks(spark):
    chunks = spark.createDataFrame(
        [(i, "feed-1", 100.0 + i, c) for i, c in enumerate(ODD_CHUNKS)],
        "frame_id long, feed_id string, received_at double, frame string",
    )
    parsed = {(r.frame_id, r.frame_index): r for r in frames.parse_frames(chunks).collect()}
    expected = {}
    for i, c in enumerate(ODD_CHUNKS):
        for index, status, event, appliance, data in plain.decode_chunk(c):
            expected[(i, index)] = (status, event, appliance, data)
    assert set(parsed) == set(expected)
    decoded = {(r.frame_id, r.frame_index): r for r in frames.decode_stream_frames(chunks).collect()}
    for key, (status, event, appliance, data) in expected.items():
        assert parsed[key].status == status
        if status == "valid":
            assert decoded[key].event == event
            assert decoded[key].appliance_id == appliance
            assert _json(decoded[key].data) == data
        else:
            assert key not in decoded


def test_decode_frames_matches_plain_rules_on_table(spark, sf001):
    chunks = read_table(spark, sf001, "stream_frames")
    got = {(r.frame_id, r.frame_index): r for r in frames.decode_stream_frames(chunks).collect()}
    expected = {}
    for r in chunks.collect():
        for index, status, event, appliance, data in plain.decode_chunk(r.frame):
            if status == "valid":
                expected[(r.frame_id, index)] = (event, appliance, data)
    assert set(got) == set(expected)
    for key, (event, appliance, data) in expected.items():
        assert (got[key].event, got[key].appliance_id, _json(got[key].data)) == (event, appliance, data)


def test_wrap_responses_with_null_bodies(spark, odd):
    table = read_table(spark, odd, "api_responses")
    got = {r.response_id: r for r in responses.wrap_responses(table).collect()}
    expected = {}
    for r in table.collect():
        if r.request not in ("STATUS", "SETTINGS", "ACTIVE-PROGRAM", "SELECTED-PROGRAM"):
            continue
        status, data, error = plain.wrap_body(r.body)
        if status == "valid":
            expected[r.response_id] = (r.request + "-REQUEST", data, error)
    assert set(got) == set(expected)
    for rid, (event, data, error) in expected.items():
        assert (got[rid].event, _json(got[rid].data), _json(got[rid].error)) == (event, data, error)
    rejects = reject_malformed(None, None, table, None).where("reason = 'unparsable'").collect()
    assert len(rejects) >= 23


def test_registry_takes_latest_usable_listing(spark, sf001):
    table = read_table(spark, sf001, "appliance_listings")
    got = {(r.feed_id, r.appliance_id): r.appliance_type for r in listings.appliance_registry(table).collect()}
    latest = {}
    for r in table.collect():
        status, data, error = plain.wrap_body(r.body)
        if status != "valid" or not isinstance(data, dict) or not isinstance(data.get("homeappliances"), list):
            continue
        if r.feed_id not in latest or (r.received_at, r.listing_id) > latest[r.feed_id][0]:
            latest[r.feed_id] = ((r.received_at, r.listing_id), data["homeappliances"])
    expected = {}
    for feed, (_, apps) in latest.items():
        for a in apps:
            expected.setdefault((feed, a["haId"]), a["type"])
    assert got == expected


def test_program_support_takes_first_definitive_answer(spark, sf001):
    table = read_table(spark, sf001, "api_responses")
    got = {r.appliance_id: (r.decided_at, list(r.programs), r.supported) for r in responses.program_support(table).collect()}
    rows = sorted(
        (r for r in table.collect() if r.request == "AVAILABLE-PROGRAMS"), key=lambda r: (r.received_at, r.response_id)
    )
    expected = {}
    for r in rows:
        status, data, error = plain.wrap_body(r.body)
        if status != "valid" or r.appliance_id in expected:
            continue
        if error is None and isinstance(data, dict) and isinstance(data.get("programs"), list):
            progs = [p.get("key") for p in data["programs"]]
            expected[r.appliance_id] = (r.received_at, progs, bool(progs))
        elif error is not None and error.get("key") == "SDK.Error.UnsupportedOperation":
            expected[r.appliance_id] = (r.received_at, [], False)
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ingest_runs_on_other_copies(spark, name):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    lines = read_table(spark, path, "archive_lines")
    assert flatten.to_event_rows(archive.archive_envelopes(lines)).count() > 0
