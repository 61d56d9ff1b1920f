"""Device state views: current values, state timelines, setting history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.functions.scan import ScanOps, event_scan, time_chunk
from hearthlog.functions.time import seconds_between
from hearthlog.profile import DEFAULT_PROFILE, Profile


def typed_entries(events: DataFrame) -> DataFrame:
    """One row per payload key with its typed JSON value."""
    return events.select(
        "appliance_id",
        "event",
        "timestamp",
        F.explode(F.from_json("data_json", "map<string,variant>")).alias("key", "value"),
    ).select("appliance_id", "event", "timestamp", "key", J.as_json(F.col("value")).alias("value_json"))


def latest_values(entries: DataFrame) -> DataFrame:
    """Latest (timestamp, event) value per appliance and key.

    ``max_by`` combines map-side, so a key reported millions of times costs
    one partial row per task before the shuffle.
    """
    return entries.groupBy("appliance_id", "key").agg(
        F.max_by(F.struct("value_json", "timestamp", "event"), F.struct("timestamp", "event")).alias("_l")
    ).select(
        "appliance_id",
        "key",
        F.col("_l.value_json").alias("value_json"),
        F.col("_l.timestamp").alias("updated_at"),
        F.col("_l.event").alias("event"),
    )


def appliance_current_state(events: DataFrame) -> DataFrame:
    return latest_values(typed_entries(events.where(F.col("appliance_id") != "")))


def _intervals(rows: DataFrame, value_col: str, profile: Profile, chunked: bool) -> DataFrame:
    """Intervals of constant ``value_col`` per appliance in (timestamp, event)
    order: a row starts one when its value differs from the previous row's.
    Each interval ends where the next one starts."""
    size = profile.scan_chunk_s if chunked else None
    staged = rows.withColumn("_chunk", time_chunk(F.col("timestamp"), size))
    scan = event_scan(profile, chunked=chunked)
    with_prev = scan.apply(staged, ScanOps(prev={"_prev": F.struct(F.col(value_col).alias("v"))}))
    starts = with_prev.withColumn(
        "_start", F.col("_prev").isNull() | ~F.col(value_col).eqNullSafe(F.col("_prev.v"))
    )
    numbered = event_scan(profile, chunked=chunked).apply(starts, ScanOps(total={"_n": F.col("_start").cast("int")}))
    heads = numbered.where("_start").select(
        "appliance_id", "_n", "event", F.col("timestamp").alias("start_time"), F.col(value_col).alias("_value")
    )
    nexts = heads.select(
        "appliance_id", (F.col("_n") - 1).alias("_n"), F.col("start_time").alias("end_time")
    )
    return heads.join(nexts, ["appliance_id", "_n"], "left")


def operation_state_timeline(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    state = F.col("data")[profile.operation_state]
    reports = events.where(state.isNotNull()).select("appliance_id", "event", "timestamp", state.alias("_state"))
    iv = _intervals(reports, "_state", profile, chunked)
    return iv.select(
        "appliance_id",
        "start_time",
        "event",
        F.substring_index(F.col("_value"), ".", -1).alias("state"),
        "end_time",
        F.when(F.col("end_time").isNotNull(), seconds_between(F.col("end_time"), F.col("start_time"))).alias(
            "duration_seconds"
        ),
    )


def connectivity_intervals(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    rows = events.where(F.col("event").isin("CONNECTED", "DISCONNECTED")).select("appliance_id", "event", "timestamp")
    iv = _intervals(rows.withColumn("_kind", F.col("event")), "_kind", profile, chunked)
    return iv.select(
        "appliance_id",
        "start_time",
        F.when(F.col("_value") == "CONNECTED", F.lit("connected")).otherwise(F.lit("disconnected")).alias("state"),
        "end_time",
    )


def setting_changes(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Each report of a setting whose typed value differs from the previous
    report of that setting on that appliance (or is the first)."""
    entries = typed_entries(events).where(F.col("key").contains(profile.setting_marker))
    size = profile.scan_chunk_s if chunked else None
    staged = entries.withColumn("_chunk", time_chunk(F.col("timestamp"), size))
    scan = event_scan(profile, keys=["appliance_id", "key"], chunked=chunked)
    with_prev = scan.apply(staged, ScanOps(prev={"_prev": F.struct(F.col("value_json").alias("v"))}))
    changed = F.col("_prev").isNull() | ~F.col("value_json").eqNullSafe(F.col("_prev.v"))
    return with_prev.where(changed).select(
        "appliance_id",
        "key",
        "timestamp",
        "event",
        F.col("_prev.v").alias("old_value_json"),
        F.col("value_json").alias("new_value_json"),
    )


OPERATION_STATE_TIMELINE_SQL = """
WITH reports AS (
  SELECT appliance_id, event, "timestamp", data['BSH.Common.Status.OperationState'] AS s
  FROM event_store WHERE data['BSH.Common.Status.OperationState'] IS NOT NULL
), marked AS (
  SELECT *, lag(s) OVER (PARTITION BY appliance_id ORDER BY "timestamp", event) AS prev_s,
         row_number() OVER (PARTITION BY appliance_id ORDER BY "timestamp", event) AS rn
  FROM reports
), heads AS (
  SELECT * FROM marked WHERE rn = 1 OR s IS DISTINCT FROM prev_s
), ivs AS (
  SELECT appliance_id, "timestamp" AS start_time, event, split_part(s, '.', -1) AS state,
         lead("timestamp") OVER (PARTITION BY appliance_id ORDER BY "timestamp", event) AS end_time
  FROM heads
)
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds FROM ivs
"""

CONNECTIVITY_INTERVALS_SQL = """
WITH rows_ AS (
  SELECT appliance_id, event, "timestamp",
         lag(event) OVER (PARTITION BY appliance_id ORDER BY "timestamp", event) AS prev_e,
         row_number() OVER (PARTITION BY appliance_id ORDER BY "timestamp", event) AS rn
  FROM event_store WHERE event IN ('CONNECTED', 'DISCONNECTED')
), heads AS (SELECT * FROM rows_ WHERE rn = 1 OR event <> prev_e)
SELECT appliance_id, "timestamp" AS start_time,
       CASE WHEN event = 'CONNECTED' THEN 'connected' ELSE 'disconnected' END AS state,
       lead("timestamp") OVER (PARTITION BY appliance_id ORDER BY "timestamp", event) AS end_time
FROM heads
"""

APPLIANCE_CURRENT_STATE_SQL = """
WITH e AS (
  SELECT appliance_id, event, "timestamp", data_json, unnest(map_keys(data)) AS key
  FROM event_store WHERE appliance_id <> ''
)
SELECT appliance_id, key,
       arg_max(json_extract(data_json::json, '$."' || key || '"')::varchar, ("timestamp", event)) AS value_json,
       max("timestamp") AS updated_at,
       arg_max(event, ("timestamp", event)) AS event
FROM e GROUP BY appliance_id, key
"""

SETTING_CHANGES_SQL = """
WITH e AS (
  SELECT appliance_id, event, "timestamp", data_json, unnest(map_keys(data)) AS key FROM event_store
), s AS (
  SELECT appliance_id, event, "timestamp", key,
         json_extract(data_json::json, '$."' || key || '"')::varchar AS v
  FROM e WHERE key LIKE '%.Setting.%'
), p AS (
  SELECT *, lag(v) OVER w AS prev_v, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY appliance_id, key ORDER BY "timestamp", event)
)
SELECT appliance_id, key, "timestamp", event, prev_v AS old_value_json, v AS new_value_json
FROM p WHERE rn = 1 OR v IS DISTINCT FROM prev_v
"""
