"""Small hand-built appliance logs with known answers.

Each case builds event-table rows (appliance, kind, epoch seconds, flat
payload) and checks sessions, alert episodes or appliance types. The washer,
hob and coffee-maker logs are made up for the tests; only the vendor key
names are real.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hearthlog.operators import  payload
from hearthlog.profile import Profile

P = Profile()
WASHER = "WASHER-TEST-0001"
HOB = "HOB-TEST-0002"
COFFEE = "COFFEE-TEST-0003"
PRESENT = "BSH.Common.EnumType.EventPresentState.Present"
OFF = "BSH.Common.EnumType.EventPresentState.Off"
DRIP_TRAY = "ConsumerProducts.CoffeeMaker.Event.DripTrayFull"
PROGRESS = "BSH.Common.Option.ProgramProgress"
BASE = 1_700_000_000

SCHEMA = "appliance_id string, event string, timestamp timestamp, data map<string,string>, data_json string"


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def events(spark, rows):
    """Event-table frame from (appliance, kind, epoch seconds, flat payload)."""
    out = []
    for app, kind, t, data in rows:
        ts = dt.datetime.fromtimestamp(t, tz=dt.timezone.utc)
        out.append((app, kind, ts, {k: _text(v) for k, v in data.items()},
                    json.dumps(data, separators=(",", ":"))))
    return spark.createDataFrame(out, SCHEMA)


def epoch(ts):
    return None if ts is None else round(ts.replace(tzinfo=dt.timezone.utc).timestamp(), 6)


def state(v):
    return P.operation_state_prefix + v


def connected(app, t):
    return (app, "CONNECTED", t, {"BSH.Common.Appliance.Connected": True})


def disconnected(app, t):
    return (app, "DISCONNECTED", t, {"BSH.Common.Appliance.Disconnected": True})


def alert(app, t, value, key=P.program_finished):
    return (app, "EVENT", t, {key: value})


# Appliance types, from announced selected programs.

def test_hob_type(spark):
    rows = [(HOB, "NOTIFY", BASE, {P.selected_program: "Cooking.Hob.Program.PowerLevelMode"})]
    got = [(r.appliance_id, r.appliance_type) for r in payload.appliance_types(events(spark, rows), P).collect()]
    assert got == [(HOB, "Hob")]


def test_null_program_gives_no_type(spark):
    rows = [(COFFEE, "NOTIFY", BASE, {P.selected_program: None})]
    assert payload.appliance_types(events(spark, rows), P).count() == 0


def test_types_of_two_appliances(spark):
    rows = [
        (COFFEE, "NOTIFY", BASE, {P.selected_program: None}),
        (COFFEE, "NOTIFY", BASE + 10, {P.selected_program: "ConsumerProducts.CoffeeMaker.Program.Beverage.Coffee"}),
        (WASHER, "NOTIFY", BASE + 20, {P.selected_program: "LaundryCare.Washer.Program.Cotton"}),
    ]
    assert payload.appliance_types(events(spark, rows), P).count() == 2


# Alert episodes.


# Program sessions.


def _a(t):
    return (WASHER, "NOTIFY", BASE + t, {P.active_program: "Group.Type.Program.A"})


def _b(t):
    return (WASHER, "NOTIFY", BASE + t, {P.active_program: "Group.Type.Program.B"})


def _run(t, kind="STATUS"):
    return (WASHER, kind, BASE + t, {P.operation_state: state("Run")})


def _progress(t):
    return (WASHER, "NOTIFY", BASE + t, {PROGRESS: t % 100})
