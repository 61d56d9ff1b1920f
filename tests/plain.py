"""Plain-Python restatements of the ingest rules, used as brute-force
references for the Spark operators on small inputs."""

from __future__ import annotations

import json
import math

KEYS = {"appliance_id", "event", "timestamp", "data", "error"}
ACTIVE = "BSH.Common.Root.ActiveProgram"
SELECTED = "BSH.Common.Root.SelectedProgram"
OFFLINE = "SDK.Error.HomeAppliance.Connection.Initialization.Failed"


class Rejected(Exception):
    pass


def _payload(value):
    if value is None or value == {}:
        return None
    return value


def parse_line(line: str):
    """('empty'|'untimed'|'unparsable'|'valid', envelope dict or None)."""
    if line == "":
        return "empty", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "unparsable", None
    if not isinstance(obj, dict) or set(obj) - KEYS or "event" not in obj or "timestamp" not in obj:
        return "unparsable", None
    if obj["timestamp"] is None:
        return "untimed", None
    ts = obj["timestamp"]
    if isinstance(ts, bool) or not isinstance(ts, (int, float)) or not isinstance(obj["event"], str):
        return "unparsable", None
    if obj.get("appliance_id") is not None and not isinstance(obj["appliance_id"], str):
        return "unparsable", None
    return "valid", {
        "appliance_id": obj.get("appliance_id"),
        "event": obj["event"],
        "timestamp": float(ts),
        "data": _payload(obj.get("data")),
        "error": _payload(obj.get("error")),
    }


def decode_chunk(chunk: str):
    """[(frame_index, status, event, appliance_id, data)] for one chunk."""
    lines = [l[:-1] if l.endswith("\r") else l for l in chunk.split("\n")]
    pieces = [p for p in "\n".join(lines).split("\n\n") if p]
    out = []
    for index, piece in enumerate(pieces):
        event = appliance = data_text = None
        for line in piece.split("\n"):
            if line.startswith("event:"):
                event = line[6:].strip()
            elif line.startswith("id:"):
                appliance = line[3:].strip()
            elif line.startswith("data:"):
                data_text = line[5:]
        status, data = "valid", None
        if event is None:
            status = "no_event"
        elif data_text:
            try:
                data = json.loads(data_text)
            except ValueError:
                status = "unparsable"
        out.append((index, status, event, appliance, data))
    return out


def wrap_body(body):
    """('valid', data, error) or ('invalid', None, None)."""
    if body is None:
        return "invalid", None, None
    try:
        obj = json.loads(body)
    except ValueError:
        return "invalid", None, None
    if not isinstance(obj, dict) or len(obj) != 1 or not ({"data", "error"} & set(obj)):
        return "invalid", None, None
    return "valid", obj.get("data"), obj.get("error")


def _items(lst):
    if not isinstance(lst, list):
        raise Rejected()
    out = {}
    for item in lst:
        if not isinstance(item, dict) or "key" not in item or "value" not in item or item["key"] is None:
            raise Rejected()
        out[item["key"]] = item["value"]
    return out


def flatten(env) -> dict:
    """Flat payload of an envelope; raises Rejected."""
    event, data, error = env["event"], env["data"], env["error"]
    key = error.get("key") if isinstance(error, dict) and error else None
    if event == "KEEP-ALIVE":
        return {}
    if key is not None and len(key) == 3:
        return {}
    for kind, root, none_key in (
        ("ACTIVE-PROGRAM-REQUEST", ACTIVE, "SDK.Error.NoProgramActive"),
        ("SELECTED-PROGRAM-REQUEST", SELECTED, "SDK.Error.NoProgramSelected"),
    ):
        if event == kind:
            if key in (none_key, OFFLINE):
                return {root: None}
            if not isinstance(data, dict) or "options" not in data or "key" not in data:
                raise Rejected()
            out = _items(data["options"])
            out.pop(root, None)
            out[root] = data["key"]
            return out
    if error is not None:
        return {}
    if event == "STATUS-REQUEST":
        if not isinstance(data, dict) or "status" not in data:
            raise Rejected()
        return _items(data["status"])
    if event == "SETTINGS-REQUEST":
        if not isinstance(data, dict) or "settings" not in data:
            raise Rejected()
        return _items(data["settings"])
    if event in ("CONNECTED", "DISCONNECTED"):
        if isinstance(data, dict) and "key" in data:
            if "value" not in data:
                raise Rejected()
            return {data["key"]: data["value"]}
        return {}
    if isinstance(data, dict) and "items" in data:
        return _items(data["items"])
    raise Rejected()


def micros(seconds: float) -> int:
    """Epoch seconds to microseconds, halves to even, as datetime does."""
    frac, whole = math.modf(seconds)
    return int(whole) * 1_000_000 + round(frac * 1e6)


def value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)
