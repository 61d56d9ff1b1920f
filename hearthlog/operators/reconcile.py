"""Comparing versions of the same history: copies of the events, and of the sessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.functions.time import utc_day
from hearthlog.operators.dedupe import KEY

SESSION_IDENTITY = ["appliance_id", "trigger_time", "start_time", "end_time", "program"]


def reconcile_event_copies(copies: dict[str, DataFrame]) -> DataFrame:
    """Events that a copy lost, or that copies hold with different payloads.

    ``copies`` names event tables, each with one payload (``data_json``) per key. A copy
    answers for the UTC days of which it holds any event. Per event, ``in_<name>`` says
    whether that copy holds it, NULL where it doesn't answer for the day; ``payloads``
    counts the different payloads. Events on which all copies agree have no row.

    All copies are grouped once by key. Which days a copy covers is a small table of its
    own, a row for each day.
    """
    rows = reduce(DataFrame.union, (
        events.select(*KEY, J.payload_identity(F.col("data_json")).alias("payload"), F.lit(name).alias("copy")) for name, events in copies.items()))
    rows = rows.withColumn("_day", utc_day(F.col("timestamp")))
    holds = lambda prefix: [F.max(F.col("copy") == name).alias(f"{prefix}{name}") for name in copies]
    covered = rows.groupBy("_day").agg(*holds("_covers_"))
    events = rows.groupBy("_day", *KEY).agg(*holds("_has_"), F.size(F.collect_set("payload")).cast("long").alias("payloads"))
    present = [F.when(F.col(f"_covers_{name}"), F.col(f"_has_{name}")).alias(f"in_{name}") for name in copies]
    compared = events.join(covered, "_day").select(*KEY, *present, "payloads")
    lost = reduce(lambda a, b: a | b, (F.coalesce(~F.col(f"in_{name}"), F.lit(False)) for name in copies))
    return compared.where(lost | (F.col("payloads") > 1))


def session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sessions that only one version holds, each with ``change``: removed or added.

    Session numbers differ between versions, so sessions are told by their appliance,
    times and program. Equal sessions are counted: two before and one after are one
    removed row.
    """
    both = before.select(*SESSION_IDENTITY, F.lit(-1).alias("n")).union(after.select(*SESSION_IDENTITY, F.lit(1)))
    left = both.groupBy(*SESSION_IDENTITY).agg(F.sum("n").cast("int").alias("n")).where("n != 0")
    change = F.when(F.col("n") < 0, F.lit("removed")).otherwise(F.lit("added"))
    return left.select(*SESSION_IDENTITY, F.explode(F.array_repeat(change, F.abs("n"))).alias("change"))
