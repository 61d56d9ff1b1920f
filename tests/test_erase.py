"""Erased appliances against a plain search of every text."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from hearthlog.plans import erase
from hearthlog.tables import read_table, table_path
from tests import plain


def names(text, appliance):
    at = text.find(appliance) if text else -1
    while at >= 0:
        around = text[at - 1:at] + text[at + len(appliance):][:1]
        if not any(c.isalnum() or c == "-" for c in around):
            return True
        at = text.find(appliance, at + 1)
    return False


def frames_of(chunk):
    pieces = chunk.replace("\r\n", "\n").split("\n\n")
    return [p for p in pieces if p.strip("\n")]


def expected_rest(name, text, ids):
    """What stays of a row about ``ids``, in comparable form."""
    if name == "stream_frames":
        return [f for f in frames_of(text) if not any(names(f, i) for i in ids)] or None
    if name == "appliance_listings":
        status, data, _ = plain.wrap_body(text)
        if status == "valid" and isinstance(data, dict) and isinstance(data.get("homeappliances"), list):
            return {"data": data | {"homeappliances": [a for a in data["homeappliances"] if not any(names(json.dumps(a, ensure_ascii=False), i) for i in ids)]}}
    return None


def comparable(name, text):
    return frames_of(text) if name == "stream_frames" else json.loads(text)


def check(spark, folder, removed, work):
    got = {(r.appliance_id, r.source): (r.deleted, r.trimmed) for r in erase.erase(spark, folder, spark.createDataFrame([(i,) for i in removed], "appliance_id string"), work).collect()}
    deleted, trimmed = Counter(), Counter()
    for name, (key, text) in erase.TEXTS.items():
        after = {r[key]: r for r in read_table(spark, f"{work}/tables", name).collect()}
        for row in read_table(spark, folder, name).collect():
            ids = [i for i in removed if names(row[text], i) or getattr(row, "appliance_id", None) == i]
            rest = expected_rest(name, row[text], ids) if ids else None
            if not ids:
                assert after.pop(row[key]) == row
            elif rest is None:
                assert row[key] not in after
                deleted.update((i, name) for i in ids)
            else:
                assert comparable(name, after.pop(row[key])[text]) == rest
                trimmed.update((i, name) for i in ids)
        assert not after
    events = Counter(map(str, read_table(spark, folder, "event_store").collect()))
    kept = Counter(map(str, read_table(spark, f"{work}/tables", "event_store").collect()))
    assert kept == Counter({e: n for e, n in events.items() if not any(e.startswith(f"Row(appliance_id='{i}'") for i in removed)})
    for r in read_table(spark, folder, "event_store").collect():
        deleted[r.appliance_id, "event_store"] += r.appliance_id in removed
    assert got == {(i, name): (deleted[i, name], trimmed[i, name]) for i in removed for name in [*erase.TEXTS, "event_store"]}
    return got


def removed_in(spark, folder):
    return {r.appliance_id for r in erase.removed_appliances(read_table(spark, folder, "archive_lines"), read_table(spark, folder, "stream_frames")).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_removed_appliances_leave_every_table(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    last = {}
    messages = [(r.received_at, event, a) for r in read_table(spark, folder, "stream_frames").collect() for _, status, event, a, _ in plain.decode_chunk(r.frame) if status == "valid"]
    lines = [plain.parse_line(r.line)[1] for r in read_table(spark, folder, "archive_lines").collect()]
    messages += [(e["timestamp"], e["event"], e["appliance_id"]) for e in lines if e]
    for at, event, appliance in messages:
        if event in ("PAIRED", "DEPAIRED") and appliance:
            last[appliance] = max(last.get(appliance, (at, event)), (at, event))
    removed = removed_in(spark, folder)
    assert removed == {a for a, (_, event) in last.items() if event == "DEPAIRED"} and removed
    got = check(spark, folder, sorted(removed), str(tmp_path))
    assert sum(d for d, _ in got.values()) > 0
    assert not removed_in(spark, str(tmp_path / "tables"))


def test_ids_are_found_whole_and_the_rest_stays(spark, tmp_path):
    # Made-up rows: ids in longer ids, shared chunks, other listings' members, ids with signs.
    source = str(tmp_path / "source")
    frame = lambda i, data="": f"event:STATUS\r\ndata:{data}\r\nid: {i}\r\n\r\n"
    tables = {
        "archive_lines": ("line_id long, line string", [(1, '{"appliance_id": "A-1"}'), (2, '{"x": "A-12 B-A-1 éA-1"}'), (3, "{broken /A-1/"), (4, r'{"appliance_id": "\u00fc.7"}'), (5, ""), (6, '"xü.7 ü.78"'), (7, "[ü.7]")]),
        "stream_frames": ("frame_id long, frame string", [(1, frame("A-1") + frame("C")), (2, frame("A-1") + "\n" + frame("ü.7")), (3, frame("C", '"A-1"') + ":hello\n\n" + frame("A-12")), (4, frame("C"))]),
        "api_responses": ("response_id long, appliance_id string, body string", [(1, "A-1", None), (2, "C", '{"data": "A-1"}'), (3, "C", None), (4, "a-1", "a-1")]),
        "appliance_listings": ("listing_id long, body string", [
            (1, '{"data": {"homeappliances": [{"haId": "A-1", "type": "Oven"}, {"haId": "C", "type": null, "n": 1}], "k": [null]}}'),
            (2, '{"data": {"homeappliances": [{"haId": "ü.7", "type": "Oven"}]}}'), (3, '{"error": {"key": "A-1"}}'), (4, '{"error": {"key": "C"}}')]),
        "event_store": ("appliance_id string, event string", [("A-1", "EVENT"), ("A-1", "EVENT"), ("C", "EVENT"), ("", "KEEP-ALIVE")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(source, name))
    counts = erase.erase(spark, source, spark.createDataFrame([("A-1",), ("ü.7",), ("",), ("D",), ("D",)], "appliance_id string"), str(tmp_path / "work"))
    got = {(r.appliance_id, r.source): (r.deleted, r.trimmed) for r in counts.collect()}
    expected = {("A-1", "archive_lines"): (2, 0), ("ü.7", "archive_lines"): (2, 0), ("A-1", "stream_frames"): (1, 2), ("ü.7", "stream_frames"): (1, 0),
                ("A-1", "api_responses"): (2, 0), ("A-1", "appliance_listings"): (1, 1), ("ü.7", "appliance_listings"): (0, 1), ("A-1", "event_store"): (2, 0)}
    assert got == {(i, name): expected.get((i, name), (0, 0)) for i in ("A-1", "ü.7", "D") for name in tables}
    left = {name: {r[0]: r[-1] for r in read_table(spark, str(tmp_path / "work" / "tables"), name).collect()} for name in tables}
    assert set(left["archive_lines"]) == {2, 5, 6} and set(left["api_responses"]) == {3, 4}
    assert left["stream_frames"] == {1: frame("C"), 3: ":hello\n\n" + frame("A-12"), 4: frame("C")}
    assert json.loads(left["appliance_listings"][1]) == {"data": {"homeappliances": [{"haId": "C", "type": None, "n": 1}], "k": [None]}}
    assert json.loads(left["appliance_listings"][2]) == {"data": {"homeappliances": []}} and set(left["appliance_listings"]) == {1, 2, 4}
