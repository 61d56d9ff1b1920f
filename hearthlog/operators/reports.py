"""Fleet reports built on sessions, alerts and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.functions.scan import OrderedScan, ScanOps, bucket, event_scan, time_chunk
from hearthlog.functions.time import MICROS_PER_DAY, seconds_between, utc_day, utc_day_of_epoch
from hearthlog.operators import activity, alerts
from hearthlog.operators.flatten import with_entries
from hearthlog.profile import DEFAULT_PROFILE, Profile
from hearthlog.sources import archive


def _duration(end: str, start: str):
    return seconds_between(F.col(end), F.col(start))


def program_usage(sessions: DataFrame) -> DataFrame:
    named = sessions.where(F.col("program").isNotNull())
    agg = named.groupBy("program").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("appliance_id").alias("appliances"),
        F.sum(_duration("end_time", "trigger_time")).alias("total_seconds"),
    )
    return agg.withColumn("mean_seconds", F.col("total_seconds") / F.col("sessions"))


def remaining_time_accuracy(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Announced end (first numeric remaining time) against the actual end.

    Both come from one aggregation over the contributing rows of each session.
    """
    rows = activity.contributing_rows(events, profile, chunked)
    rt = F.from_json("data_json", "map<string,variant>")[profile.remaining_time]
    numeric = J.is_number(rt)
    first = F.min_by(
        F.struct(F.col("timestamp").alias("ts"), rt.cast("double").alias("rt")),
        F.when(numeric, F.struct("timestamp", "event")),
    )
    agg = rows.groupBy("appliance_id", "session_id").agg(F.max("timestamp").alias("end_time"), first.alias("_f"))
    predicted_us = F.unix_micros(F.col("_f.ts")) + F.round(F.col("_f.rt") * F.lit(1e6)).cast("long")
    out = agg.where(F.col("_f").isNotNull()).select(
        "appliance_id", "session_id", F.timestamp_micros(predicted_us).alias("predicted_end"), "end_time"
    )
    return out.withColumn("error_seconds", _duration("end_time", "predicted_end"))


def _day_no(ts):
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def session_alerts(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Alert episodes (episode >= 1) that began while a session ran.

    A range join done as an equi-join on (appliance_id, UTC day): each session
    is listed under every day it spans, each alert under the day it began, and
    the exact bounds are checked after the join. Rows meet only within one
    appliance-day, so a busy appliance never pairs all its sessions with all
    its alerts.
    """
    s = sessions.select(
        "appliance_id",
        F.col("session_id"),
        "trigger_time",
        F.col("end_time").alias("_s_end"),
        F.explode(F.sequence(_day_no(F.col("trigger_time")), _day_no(F.col("end_time")))).alias("_day"),
    )
    a = intervals.where(F.col("episode") >= 1).select(
        "appliance_id", "alert_key", "event", "start_time", "end_time", _day_no(F.col("start_time")).alias("_day")
    )
    joined = a.join(s, ["appliance_id", "_day"]).where(
        (F.col("start_time") >= F.col("trigger_time")) & (F.col("start_time") <= F.col("_s_end"))
    )
    return joined.select("appliance_id", "session_id", "alert_key", "event", "start_time", "end_time")


def daily_active_time(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Seconds per appliance and UTC day covered by active rows.

    An active row covers the time up to the next row of its appliance; spans
    that cross midnight are split per day.
    """
    act = activity.fill_activity_frame(events, profile, chunked)
    nxt = event_scan(profile, chunked=chunked).apply(act, ScanOps(following={"_next": F.col("timestamp")}))
    spans = nxt.where(F.col("is_active") & F.col("_next").isNotNull()).select(
        "appliance_id", F.unix_micros("timestamp").alias("_a"), F.unix_micros("_next").alias("_b")
    )
    per_day = spans.select(
        "appliance_id",
        "_a",
        "_b",
        F.explode(
            F.sequence(F.floor(F.col("_a") / MICROS_PER_DAY), F.floor((F.col("_b") - 1) / MICROS_PER_DAY))
        ).alias("_d"),
    ).where(F.col("_b") > F.col("_a"))
    lo = F.greatest(F.col("_a"), F.col("_d") * MICROS_PER_DAY)
    hi = F.least(F.col("_b"), (F.col("_d") + 1) * MICROS_PER_DAY)
    agg = per_day.groupBy("appliance_id", "_d").agg(F.sum(hi - lo).alias("_us"))
    return agg.where(F.col("_us") > 0).select(
        "appliance_id",
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        (F.col("_us") / F.lit(1e6)).alias("active_seconds"),
    )


def fleet_daily_summary(events: DataFrame, sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    day = utc_day(F.col("timestamp"))
    base = events.groupBy(day.alias("day")).agg(
        F.count_distinct(F.when(F.col("appliance_id") != "", F.col("appliance_id"))).alias("appliances"),
        F.count(F.when(F.col("event") != "KEEP-ALIVE", F.lit(1))).alias("events"),
    )
    started = sessions.groupBy(utc_day(F.col("trigger_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions_started")
    )
    alerted = intervals.where(F.col("episode") >= 1).groupBy(utc_day(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts_started")
    )
    joined = base.join(started, "day", "left").join(alerted, "day", "left")
    return joined.select(
        "day",
        "appliances",
        "events",
        F.coalesce("sessions_started", F.lit(0)).cast("long").alias("sessions_started"),
        F.coalesce("alerts_started", F.lit(0)).cast("long").alias("alerts_started"),
    )


LINE_CHUNK = 50_000


def archive_quality_report(lines: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Damage counts per archive file."""
    parsed = archive.parse_lines(lines)
    valid = F.col("status") == archive.VALID
    flat = with_entries(parsed, profile)
    file_day = F.to_date(F.regexp_extract(F.col("file_name"), r"(\d{4}-\d{2}-\d{2})\.jsonl$", 1), "yyyy-MM-dd")
    width = LINE_CHUNK if chunked else None
    staged = flat.withColumn("_chunk", bucket(F.col("line_no"), width))
    scan = OrderedScan(["file_name"], ["line_no", "line_id"], "_chunk" if width else None)
    peaked = scan.apply(staged, ScanOps(peak_before={"_peak": F.when(valid, F.col("timestamp"))}))
    per_line = peaked.select(
        "file_name",
        "line",
        (F.col("status") == archive.EMPTY).alias("empty"),
        (F.col("status") == archive.UNTIMED).alias("untimed"),
        (F.col("status") == archive.UNPARSABLE).alias("unparsable"),
        (valid & F.col("entries").isNull()).alias("bad_payload"),
        (valid & (utc_day_of_epoch(F.col("timestamp")) != file_day)).alias("misfiled"),
        (valid & (F.col("timestamp") < F.col("_peak"))).alias("out_of_order"),
    )
    flags = ["empty", "untimed", "unparsable", "bad_payload", "misfiled", "out_of_order"]
    by_text = per_line.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.count(F.when(F.col(f), F.lit(1))).alias(f) for f in flags]
    )
    return by_text.groupBy("file_name").agg(
        F.sum("_copies").alias("lines"),
        *[F.sum(f).cast("long").alias(f) for f in flags[:4]],
        F.sum(F.col("_copies") - 1).alias("repeated"),
        *[F.sum(f).cast("long").alias(f) for f in flags[4:]],
    ).select("file_name", "lines", "empty", "untimed", "unparsable", "bad_payload", "repeated", "misfiled", "out_of_order")


def approx_daily_active_appliances(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct appliances per UTC day."""
    rows = envelopes.where(F.col("appliance_id").isNotNull())
    return rows.groupBy(utc_day_of_epoch(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("appliance_id", rsd).cast("double").alias("est_appliances")
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 session duration per program from a quantile
    sketch; each value is an observed duration within 1/accuracy in rank."""
    named = sessions.where(F.col("program").isNotNull()).withColumn("_d", _duration("end_time", "trigger_time"))
    agg = named.groupBy("program").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("program", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_appliances(envelopes: DataFrame, share: float = 0.01) -> DataFrame:
    """Appliances holding more than ``share`` of all envelopes.

    Counts per appliance combine map-side (one partial row per appliance and
    task), so the hot appliance costs no more than any other; the total is a
    scalar subquery.
    """
    app = F.when(F.col("event") == "KEEP-ALIVE", F.lit(None).cast("string")).otherwise(F.col("appliance_id"))
    counts = envelopes.groupBy(app.alias("appliance_id")).agg(F.count(F.lit(1)).alias("est_envelopes"))
    total = envelopes.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_envelopes") > total * F.lit(share))
