"""Erasing appliances that left their account from every table that names them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.sources import archive, frames, listings
from hearthlog.tables import API_RESPONSES, APPLIANCE_LISTINGS, ARCHIVE_LINES, EVENT_STORE, STREAM_FRAMES, new_work_dir, read_table, table_path

#: What an id may not be a mere part of: a run of letters, digits and hyphens.
RUN = r"[\p{L}\p{N}-]"
#: A place where no run goes on.
EDGE = f"(?:(?<!{RUN})|(?!{RUN}))"

#: The tables with a text that can name appliances: key, text.
TEXTS = {
    ARCHIVE_LINES: ("line_id", "line"),
    STREAM_FRAMES: ("frame_id", "frame"),
    API_RESPONSES: ("response_id", "body"),
    APPLIANCE_LISTINGS: ("listing_id", "body"),
}


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written and read back. Spark then knows their size, and broadcasts them
    in joins only if they are few."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def removed_appliances(lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """(appliance_id): appliances whose latest pairing message says that they were removed.
    If both messages have the same time, the appliance stays."""
    # Only texts that can hold such a message are parsed; an escape may hide its letters.
    archived = archive.archive_envelopes(lines.where(F.col("line").contains("PAIRED") | F.col("line").contains("\\u")))
    live = frames.frame_envelopes(chunks.where(F.col("frame").contains("PAIRED")))
    messages = reduce(DataFrame.unionByName, [e.select("appliance_id", "timestamp", "event") for e in (archived, live)])
    latest = messages.where("event IN ('PAIRED', 'DEPAIRED') AND appliance_id != ''").groupBy("appliance_id").agg(F.max(F.struct("timestamp", "event")).alias("last"))
    return latest.where("last.event = 'DEPAIRED'").select("appliance_id")


def names(text: Column, appliance_id: Column) -> Column:
    """Whether ``text`` holds the id, and not as part of a longer run."""
    literal = F.concat(F.lit(r"\Q"), F.replace(appliance_id, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.contains(text, appliance_id) & F.regexp_like(text, F.concat(F.lit(EDGE), literal, F.lit(EDGE)))


def names_any(text: Column, ids: Column) -> Column:
    return F.exists(ids, lambda i: names(text, i))


def rows_about(rows: DataFrame, key: str, text: str, removed: DataFrame) -> DataFrame:
    """(key, gone): the rows about removed appliances, and which ones.

    A row is about an appliance if its ``appliance_id`` is the id, or its text names it.
    Texts meet the ids by the first run of each id, so no text is compared with all ids.
    An id without a letter, digit or hyphen is found as ``appliance_id`` only.
    """
    ids = removed.select("appliance_id", F.regexp_extract("appliance_id", f"{RUN}+", 0).alias("run"))
    short, long = ids.where("run != ''").agg(F.min(F.length("run")), F.max(F.length("run"))).first()
    runs = F.filter(F.regexp_extract_all(text, F.lit(f"{RUN}+"), F.lit(0)), lambda r: F.length(r).between(short or 0, long or 0))
    spoken = rows.select(key, text, F.explode(F.array_distinct(runs)).alias("run"))
    named = spoken.join(ids, "run").where((F.col("run") == F.col("appliance_id")) | names(F.col(text), F.col("appliance_id")))
    if "appliance_id" in rows.columns:
        own = rows.select(key, "appliance_id")
    else:
        # Escapes can hide an id from the search in the text.
        own = rows.where(F.col(text).contains("\\")).select(key, F.get_json_object(text, "$.appliance_id").alias("appliance_id"))
    found = named.select(key, "appliance_id").unionByName(own.join(removed, "appliance_id", "left_semi").select(key, "appliance_id"))
    return found.groupBy(key).agg(F.collect_set("appliance_id").alias("gone"))


def trimmed_chunks(chunks: DataFrame) -> DataFrame:
    """(frame_id, gone, rest): the frames that name no appliance of ``gone``, as written;
    NULL if there is none."""
    pieces = F.split("frame", r"(?<=\n\r?\n)")
    rest = F.array_join(F.filter(pieces, lambda p: ~names_any(p, F.col("gone"))), "")
    return chunks.select("frame_id", "gone", F.when(F.btrim(rest, F.lit("\r\n")) != "", rest).alias("rest"))


def trimmed_listings(rows: DataFrame) -> DataFrame:
    """(listing_id, gone, rest): usable listings without the entries, and other members,
    that name an appliance of ``gone``; NULL for other answers."""
    parsed = J.with_parsed(listings.parse_listings(rows), "body", "_v")
    clean = lambda v: ~names_any(J.as_json(v), F.col("gone"))
    entries = F.filter(J.get(F.col("_v"), "$.data.homeappliances", "array<variant>"), clean)
    others = F.map_filter(J.get(F.col("_v"), "$.data", "map<string,variant>"), lambda k, v: (k != "homeappliances") & ~names_any(k, F.col("gone")) & clean(v))
    data = F.map_concat(others, F.create_map(F.lit("homeappliances"), F.to_variant_object(entries)))
    return parsed.select("listing_id", "gone", F.when(F.col("status") == "usable", F.to_json(F.struct(data.alias("data")))).alias("rest"))


TRIM = {STREAM_FRAMES: trimmed_chunks, APPLIANCE_LISTINGS: trimmed_listings}


def erase(spark: SparkSession, data_dir: str, removed: DataFrame, work: str) -> DataFrame:
    """Writes the tables without the ``removed`` appliances to the folder ``tables`` in
    ``work``, and returns (appliance_id, source, deleted, trimmed): the rows of each table
    that were about each appliance."""
    target = os.path.join(work, "tables")
    removed = stored(removed.where("appliance_id != ''").distinct(), os.path.join(work, "removed"))
    events = read_table(spark, data_dir, EVENT_STORE)
    events.join(removed, "appliance_id", "left_anti").select(events.columns).write.parquet(table_path(target, EVENT_STORE))
    treated = [events.join(removed, "appliance_id", "left_semi").select("appliance_id", F.lit(EVENT_STORE).alias("source"), F.lit(True).alias("whole"))]
    for name, (key, text) in TEXTS.items():
        rows = read_table(spark, data_dir, name)
        about = stored(rows_about(rows, key, text, removed), os.path.join(work, "about", name))
        whole = lambda r: r.select(key, "gone", F.lit(None).cast("string").alias("rest"))
        changes = stored(TRIM.get(name, whole)(rows.join(about, key)), os.path.join(work, "changes", name))
        kept = rows.join(changes, key, "left").where("gone IS NULL OR rest IS NOT NULL").withColumn(text, F.coalesce("rest", text))
        kept.select(rows.columns).write.parquet(table_path(target, name))
        treated.append(changes.select(F.explode("gone").alias("appliance_id"), F.lit(name).alias("source"), F.col("rest").isNull().alias("whole")))
    counts = reduce(DataFrame.unionByName, treated).groupBy("appliance_id", "source").agg(F.count_if("whole").alias("deleted"), F.count_if(~F.col("whole")).alias("trimmed"))
    every = removed.select("appliance_id", F.explode(F.array(*map(F.lit, [*TEXTS, EVENT_STORE]))).alias("source"))
    return every.join(counts, ["appliance_id", "source"], "left").fillna(0, ["deleted", "trimmed"])


def forget_appliances(spark: SparkSession, data_dir: str, appliances: list[str] | None = None) -> DataFrame:
    """Erases the appliances that were removed from their account, or those given.

    The input stays as it is; the new tables are written to the job's work folder. An
    appliance's own removal message goes too, so a second run finds nothing to erase.
    """
    if appliances is None:
        removed = removed_appliances(read_table(spark, data_dir, ARCHIVE_LINES), read_table(spark, data_dir, STREAM_FRAMES))
    else:
        removed = spark.createDataFrame([(a,) for a in appliances], "appliance_id string")
    return erase(spark, data_dir, removed, new_work_dir(spark, "erase"))
