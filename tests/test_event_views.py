"""Views of the event table checked against reference SQL run by DuckDB."""

import pytest

from hearthlog.operators import  health, payload
from hearthlog.profile import Profile
from hearthlog.tables import read_table
from tests.oracle import assert_same

# Small chunks force many chunk boundaries through the ordered scans.
FINE = Profile(scan_chunk_s=600)

CASES = [
    ("explode_payload", lambda ev, p: payload.explode_payload(ev), payload.EXPLODE_PAYLOAD_SQL, ("value_json",)),
    ("appliance_types", lambda ev, p: payload.appliance_types(ev, p), payload.APPLIANCE_TYPES_SQL, ()),
]


@pytest.mark.parametrize("name,build,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("profile", [Profile(), FINE], ids=["day-chunks", "fine-chunks"])
def test_matches_reference_sql(spark, sf001, name, build, sql, json_cols, profile):
    events = read_table(spark, sf001, "event_store")
    n = assert_same(build(events, profile), sf001, sql, json_cols)
    assert n > 0


@pytest.mark.parametrize("name,build,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, build, sql, json_cols):
    events = read_table(spark, odd, "event_store")
    assert_same(build(events, FINE), odd, sql, json_cols)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_health_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    frames = read_table(spark, data_dir, "stream_frames")
    answers = read_table(spark, data_dir, "api_responses")
    assert_same(health.feed_silences(frames, FINE), data_dir, health.FEED_SILENCES_SQL)
    assert_same(health.late_arrival_report(frames, answers), data_dir, health.LATE_ARRIVAL_REPORT_SQL)
