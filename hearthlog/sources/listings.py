"""Captured appliance listings: the registry of appliances per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions import json as J

APPLIANCE_TYPE = "array<struct<haId:string,type:string>>"


def parse_listings(listings: DataFrame) -> DataFrame:
    """Every listing with a status: usable, error_answer or unparsable."""
    parsed = J.with_parsed(listings, "body", "_v")
    staged = parsed.select("*", J.top_keys(F.col("_v")).alias("_keys"))
    apps = J.get(F.col("_v"), "$.data.homeappliances", APPLIANCE_TYPE)
    one_key = F.col("_keys").isNotNull() & (F.size("_keys") == 1)
    status = (
        F.when(one_key & F.array_contains("_keys", "data") & apps.isNotNull(), F.lit("usable"))
        .when(one_key & F.array_contains("_keys", "error"), F.lit("error_answer"))
        .otherwise(F.lit("unparsable"))
    )
    return staged.select(*listings.columns, status.alias("status"), apps.alias("appliances"))


def judged_listings(listings: DataFrame) -> DataFrame:
    """Every listing with its ``appliances`` and ``reason``: NULL for a usable one, else
    why it is rejected."""
    return parse_listings(listings).select(
        "*", F.lit("appliance_listings").alias("source"), F.col("listing_id").alias("source_id"), F.lit(0).alias("item"),
        F.when(F.col("status") != "usable", F.col("status")).alias("reason"))


def usable_listings(listings: DataFrame) -> DataFrame:
    return parse_listings(listings).where(F.col("status") == "usable")


def listing_members(usable: DataFrame) -> DataFrame:
    """One row per distinct appliance of each usable listing (first entry wins)."""
    exploded = usable.select(
        "listing_id", "feed_id", "received_at", F.posexplode("appliances").alias("pos", "app")
    ).where(F.col("app.haId").isNotNull())
    return exploded.groupBy("listing_id", "feed_id", "received_at", F.col("app.haId").alias("appliance_id")).agg(
        F.min_by(F.col("app.type"), F.col("pos")).alias("appliance_type")
    )


def appliance_registry(listings: DataFrame) -> DataFrame:
    return registry_of(usable_listings(listings))


def registry_of(usable: DataFrame) -> DataFrame:
    """Appliances of the latest usable listing of each feed, with their type.

    Latest means the greatest received_at, ties broken by listing_id. The
    listing table holds a few rows per feed, so this is a small aggregation.
    """
    latest = usable.groupBy("feed_id").agg(
        F.max_by("listing_id", F.struct("received_at", "listing_id")).alias("listing_id")
    )
    members = listing_members(usable)
    return members.join(latest, ["feed_id", "listing_id"], "left_semi").select(
        "feed_id", "appliance_id", "appliance_type", F.col("received_at").alias("listed_at")
    )


def registry_changes(listings: DataFrame) -> DataFrame:
    """Appliances added to or removed from each feed between consecutive
    usable listings. The first usable listing adds all its appliances."""
    usable = usable_listings(listings)
    w = Window.partitionBy("feed_id").orderBy("received_at", "listing_id")
    seq = usable.select("feed_id", "listing_id", "received_at", F.lag("listing_id").over(w).alias("prev_listing_id"))
    members = listing_members(usable).select("listing_id", "appliance_id")
    current = seq.join(members, "listing_id")
    previous = members.select(F.col("listing_id").alias("prev_listing_id"), "appliance_id")
    added = current.join(previous, ["prev_listing_id", "appliance_id"], "left_anti").select(
        "feed_id", "listing_id", "received_at", "appliance_id", F.lit("added").alias("change")
    )
    removed = (
        seq.where(F.col("prev_listing_id").isNotNull())
        .join(previous, "prev_listing_id")
        .join(members, ["listing_id", "appliance_id"], "left_anti")
        .select("feed_id", "listing_id", "received_at", "appliance_id", F.lit("removed").alias("change"))
    )
    return added.unionByName(removed)
