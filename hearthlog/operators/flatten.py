"""Flattening: every payload shape to one flat key/value set per envelope.

The rules apply in a fixed order; the first that matches decides. A payload
that no rule accepts is rejected (``entries`` is NULL) instead of failing the
job. Entries keep typed VARIANT values; within a payload the last duplicate key
wins.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlog.functions import json as J
from hearthlog.functions.time import epoch_to_timestamp
from hearthlog.profile import DEFAULT_PROFILE, Profile
from hearthlog.sources.archive import error_key


def _items(v: Column, path: str) -> Column:
    """Item list at ``path`` as entries; NULL when missing or when an item
    lacks its key or value (a JSON null value is allowed)."""
    arr = J.get(v, path, J.ENTRY_TYPE)
    broken = F.exists(arr, lambda x: x["key"].isNull() | x["value"].isNull())
    return F.when(arr.isNotNull() & ~broken, arr)


def _entry(key: str | Column, value: Column) -> Column:
    k = F.lit(key) if isinstance(key, str) else key
    return F.struct(k.alias("key"), value.alias("value"))


def _json_null() -> Column:
    return F.parse_json(F.lit("null"))


def flat_entries(event: Column, data_v: Column, error_v: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Flat payload of an envelope as ``array<struct<key, value VARIANT>>``,
    before duplicate keys are resolved. NULL means the envelope is rejected.
    """
    ek = error_key(error_v)
    empty = F.array().cast(J.ENTRY_TYPE)
    key_v = J.get(data_v, "$.key")

    def program_request(root_key: str, none_error: str) -> tuple[Column, Column]:
        nothing = F.array(_entry(root_key, _json_null())).cast(J.ENTRY_TYPE)
        opts = _items(data_v, "$.options")
        full = F.when(opts.isNotNull() & key_v.isNotNull(), F.array_append(opts, _entry(root_key, key_v)))
        return ek.isin(none_error, profile.offline), nothing, full

    ap_none, ap_nothing, ap_full = program_request(profile.active_program, profile.no_program_active)
    sp_none, sp_nothing, sp_full = program_request(profile.selected_program, profile.no_program_selected)

    conn_key = J.get(data_v, "$.key", "string")
    conn_val = J.get(data_v, "$.value")
    connection = F.when(conn_key.isNull(), empty).when(
        conn_val.isNotNull(), F.array(_entry(conn_key, conn_val)).cast(J.ENTRY_TYPE)
    )
    has_items = J.get(data_v, "$.items").isNotNull()

    entries = (
        F.when(event == "KEEP-ALIVE", empty)
        .when(ek.isNotNull() & (F.length(ek) == 3), empty)
        .when((event == "ACTIVE-PROGRAM-REQUEST") & F.coalesce(ap_none, F.lit(False)), ap_nothing)
        .when(event == "ACTIVE-PROGRAM-REQUEST", ap_full)
        .when((event == "SELECTED-PROGRAM-REQUEST") & F.coalesce(sp_none, F.lit(False)), sp_nothing)
        .when(event == "SELECTED-PROGRAM-REQUEST", sp_full)
        .when(error_v.isNotNull(), empty)
        .when(event == "STATUS-REQUEST", _items(data_v, "$.status"))
        .when(event == "SETTINGS-REQUEST", _items(data_v, "$.settings"))
        .when(event.isin("CONNECTED", "DISCONNECTED"), connection)
        .when(has_items, _items(data_v, "$.items"))
    )
    return entries


def with_entries(env: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``entries`` (NULL for rejected envelopes) to an envelope frame.

    The rule chain is computed once, inside a one-element generator. A filter
    on ``entries`` (such as dropping rejected envelopes) then stays above the
    generator; pushed below a plain projection it would copy the whole chain
    into the filter condition once per reference.
    """
    raw = flat_entries(F.col("event"), F.col("data_v"), F.col("error_v"), profile)
    staged = env.select("*", F.inline(F.array(F.struct(raw.alias("_raw_entries")))))
    return staged.withColumn("entries", J.last_wins(F.col("_raw_entries"))).drop("_raw_entries")


def judged_payloads(judged: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``entries`` to judged envelopes, and a ``reason`` to those that no rule
    accepts. Rows without an event are no envelopes and keep theirs."""
    flat = with_entries(judged, profile)
    bad = F.when(F.col("event").isNotNull() & F.col("entries").isNull(), F.lit("bad_payload"))
    return flat.withColumn("reason", F.coalesce("reason", bad))


class _Number(str):
    """A number as it stands in a JSON text."""


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _written_numbers(lines: pd.Series) -> pd.Series:
    """The numbers with a fraction or exponent in the payload of archive lines, by key
    and as written."""

    def numbers(line: str | None) -> dict[str, str] | None:
        data = json.loads(line, parse_float=_Number).get("data") if line else None
        if not isinstance(data, dict):
            return None
        lists = [data[name] for name in ("items", "status", "settings", "options") if isinstance(data.get(name), list)]
        items = [item for listed in [*lists, [data]] for item in listed if isinstance(item, dict)]
        return {item["key"]: str(item["value"]) for item in items if isinstance(item.get("value"), _Number) and isinstance(item.get("key"), str)}

    return lines.map(numbers)


#: A number that loses its form when Spark parses it: zeros at the end, or an exponent.
_REWRITTEN = r"[:,\[]\s*-?\d+(?:\.\d*0(?!\d)|(?:\.\d+)?[eE])"


def with_payload(flat: DataFrame) -> DataFrame:
    """Adds ``payload``, the entries as ``array<struct<key, value_text, value_json>>``.

    The text of a number is the one in the archive ``line``. Only accepted lines with a
    number that Spark would rewrite are parsed for it again.
    """
    asked = F.when(F.col("entries").isNotNull() & F.col("line").rlike(_REWRITTEN), F.col("line"))
    own = lambda e: F.try_element_at("_written", e["key"])
    same = lambda e: own(e).try_cast("double") == e["value"].try_cast("double")
    payload = F.transform("entries", lambda e: F.struct(
        e["key"].alias("key"), F.when(same(e), own(e)).otherwise(J.as_text(e["value"])).alias("value_text"), J.as_json(e["value"]).alias("value_json")))
    return flat.withColumn("_written", _written_numbers(asked)).withColumn("payload", payload).drop("_written")


def flatten_payload(env: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per archive envelope and payload key, as text and as typed JSON."""
    flat = with_entries(env, profile).where(F.col("entries").isNotNull())
    return with_payload(flat).select("line_id", F.inline_outer("payload")).where("key is not null")


def event_row_columns() -> list[Column]:
    """Event-table columns of an envelope frame that carries ``entries``."""
    return [
        F.coalesce(F.col("appliance_id"), F.lit("")).alias("appliance_id"),
        F.col("event"),
        epoch_to_timestamp(F.col("timestamp")).alias("timestamp"),
        J.entries_to_text_map(F.col("entries")).alias("data"),
        J.entries_to_json(F.col("entries")).alias("data_json"),
    ]


def to_event_rows(env: DataFrame, id_col: str = "line_id", profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Accepted envelopes in the event-table schema, with the payload size."""
    flat = with_entries(env, profile).where(F.col("entries").isNotNull())
    return flat.select(
        id_col,
        F.coalesce(F.col("appliance_id"), F.lit("")).alias("appliance_id"),
        "event",
        epoch_to_timestamp(F.col("timestamp")).alias("timestamp"),
        J.entries_to_json(F.col("entries")).alias("data_json"),
        F.size("entries").cast("int").alias("n_keys"),
    )
