"""Payload views of the event table: one row per key, appliance types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.profile import DEFAULT_PROFILE, Profile


def explode_payload(events: DataFrame) -> DataFrame:
    """One row per payload key: the text value and the typed JSON value.

    The text map and the typed JSON hold the same keys. They are zipped before
    the explode, so ``data_json`` is parsed once per row, not once per key.
    """
    typed = F.coalesce(F.from_json("data_json", "map<string,variant>"), F.from_json(F.lit("{}"), "map<string,variant>"))
    both = F.map_zip_with("data", typed, lambda _, text, value: F.struct(text.alias("value_text"), J.as_json(value).alias("value_json")))
    return events.select("appliance_id", "event", "timestamp", F.explode(both).alias("key", "_values")).select(
        "appliance_id", "event", "timestamp", "key", "_values.value_text", "_values.value_json"
    )


def appliance_types(events: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Second dotted segment of each announced SelectedProgram, per appliance."""
    selected = F.col("data")[profile.selected_program]
    return (
        events.where((F.col("event") == "NOTIFY") & selected.isNotNull())
        .select("appliance_id", F.split_part(selected, F.lit("."), F.lit(2)).alias("appliance_type"))
        .distinct()
    )


EXPLODE_PAYLOAD_SQL = """
SELECT appliance_id, event, "timestamp", key, value_text,
       json_extract(data_json::json, '$."' || key || '"')::varchar AS value_json
FROM (SELECT appliance_id, event, "timestamp", data_json, unnest(map_keys(data)) AS key,
             unnest(map_values(data)) AS value_text FROM event_store)
"""

APPLIANCE_TYPES_SQL = """
SELECT DISTINCT appliance_id, split_part(data['BSH.Common.Root.SelectedProgram'], '.', 2) AS appliance_type
FROM event_store
WHERE event = 'NOTIFY' AND data['BSH.Common.Root.SelectedProgram'] IS NOT NULL
"""
