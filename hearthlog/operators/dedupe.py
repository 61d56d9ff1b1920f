"""First arrival per event key: (appliance_id, event, timestamp).

The key is unique in the event table. A replay, or a second copy with a
different payload, keeps the first arrival. ``min_by`` over an explicit arrival
order states which row is first; it aggregates map-side, so a key repeated
many times is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.functions.scan import dealt
from hearthlog.operators.flatten import with_entries
from hearthlog.functions.time import epoch_to_timestamp
from hearthlog.profile import DEFAULT_PROFILE, Profile

KEY = ["appliance_id", "event", "timestamp"]


def first_arrivals(rows: DataFrame, arrival: list[str], keep: list[str], parts: int | None = None) -> DataFrame:
    """One row per key: the ``keep`` columns of the first row in ``arrival`` order.

    Spark sorts the rows of a task, payloads included, to combine them. They are dealt out
    in even parts first, else a task would hold all that a file split unpacks to. With
    ``parts``, the number of partitions for a large table, the rows are combined twice: the
    copies of a key in several shares, so that a key repeated many times is many tasks,
    then the first of each share.
    """
    if parts:
        shared = rows.withColumn("_share", F.pmod(F.xxhash64(*arrival), F.lit(parts)))
        shares = dealt(shared, parts, *KEY, "_share").groupBy(*KEY, "_share").agg(
            F.min_by(F.struct(*keep, *arrival), F.struct(*arrival)).alias("_row")
        )
        rows = dealt(shares.select(*KEY, "_row.*"), parts, *KEY)
        first = rows.groupBy(*KEY).agg(F.min_by(F.struct(*keep), F.struct(*arrival)).alias("_first"))
        return first.select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in keep])
    first = rows.hint("rebalance", *KEY, *arrival).groupBy(*KEY).agg(
        F.min_by(F.struct(*keep), F.struct(*arrival)).alias("_first")
    )
    return first.select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in keep])


def archive_event_rows(env: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Accepted archive envelopes as event rows, with arrival columns."""
    flat = with_entries(env, profile).where(F.col("entries").isNotNull())
    return flat.select(
        "line_id",
        "file_name",
        "line_no",
        F.coalesce(F.col("appliance_id"), F.lit("")).alias("appliance_id"),
        "event",
        epoch_to_timestamp(F.col("timestamp")).alias("timestamp"),
        J.entries_to_text_map(F.col("entries")).alias("data"),
        J.entries_to_json(F.col("entries")).alias("data_json"),
    )


def dedupe_events(rows: DataFrame) -> DataFrame:
    """First arrival (file_name, then line_no) per key of archive event rows."""
    return first_arrivals(rows, ["file_name", "line_no"], ["line_id", "data_json"])


def dedupe_event_table(rows: DataFrame, arrival: list[str], parts: int | None = None) -> DataFrame:
    """First arrival per key, in the event-table schema."""
    return first_arrivals(rows, arrival, ["data", "data_json"], parts)


def duplicate_conflicts(rows: DataFrame) -> DataFrame:
    """Keys that arrive more than once, and whether the copies disagree.

    Payloads are compared as parsed JSON: each is normalised to its entries
    sorted by key, with values as canonical JSON, before counting distinct
    values.
    """
    entries = F.map_entries(F.from_json("data_json", "map<string,variant>"))
    canon = F.to_json(
        F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].alias("k"), F.to_json(e["value"]).alias("v"))))
    )
    grouped = rows.withColumn("_canon", F.coalesce(canon, F.col("data_json"))).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_canon").alias("distinct_payloads"),
        F.min_by(F.struct("line_id", "data_json"), F.struct("file_name", "line_no")).alias("_first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *KEY,
        "copies",
        "distinct_payloads",
        F.col("_first.line_id").alias("first_line_id"),
        F.col("_first.data_json").alias("kept_payload"),
    )
