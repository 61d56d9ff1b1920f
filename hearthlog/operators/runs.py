"""What the program runs of a fleet add up to: load, finishes, outcomes, upkeep.

Sessions meet other events by their place in time: an alert meets the session before it,
a row the session whose ending it belongs to. Each of these is one ordered scan over both
tables, in time chunks, not a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.functions.scan import OrderedScan, ScanOps, bucket, with_latest
from hearthlog.operators import activity
from hearthlog.profile import DEFAULT_PROFILE, Profile
from hearthlog.tables import pinned

HOUR_US = 3600 * 1_000_000
#: The fleet's moments are scanned in chunks of a minute.
FLEET_CHUNK_US = 60 * 1_000_000


def _changes(events: DataFrame, profile: Profile, chunked: bool) -> DataFrame:
    """(at, change): the moments at which the number of running appliances changes.

    An active row counts up to the next row of its appliance, so the number rises
    where activity begins and falls where it ends, or at an appliance's last row.
    """
    rows = activity.fill_activity_frame(events, profile, chunked)
    now, before = F.col("is_active").cast("int"), F.coalesce(F.col("prev_active"), F.lit(False)).cast("int")
    turns = rows.select(F.unix_micros("timestamp").alias("at"), (now - before).alias("change")).where("change != 0")
    last = rows.groupBy("appliance_id").agg(F.max(F.struct("timestamp", "event", "is_active")).alias("last"))
    ends = last.where("last.is_active").select(F.unix_micros("last.timestamp"), F.lit(-1))
    return pinned(turns.union(ends))


def peak_concurrent_runs(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Per UTC hour with any running appliance: the most that ran at one moment, from
    when, and the running time of all in seconds.

    The running total over all changes has no key to split it by. It is summed within
    minutes, and what earlier minutes add up to is carried into each, so a single task
    only sees one row for each minute of history. The start of every hour is a moment of
    its own: it holds what the hour begins with, also where nothing changes for hours.
    """
    changes = _changes(events, profile, chunked)
    span = changes.agg(F.floor(F.min("at") / HOUR_US).alias("first"), F.floor(F.max("at") / HOUR_US).alias("last"))
    hours = span.where("first is not null").select(F.explode(F.transform(F.sequence("first", "last"), lambda hour: hour * HOUR_US)).alias("at"), F.lit(0))
    moments = changes.union(hours).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("_minute", bucket(F.col("at"), FLEET_CHUNK_US if chunked else None))
    counted = OrderedScan([], ["at"], "_minute" if chunked else None).apply(moments, ScanOps(total={"running": F.col("change")}))
    hour = F.floor(F.col("at") / HOUR_US) * HOUR_US
    per_hour = counted.withColumn("hour", hour).groupBy("hour").agg(
        F.max(F.struct("running", (-F.col("at")).alias("from"))).alias("peak"),
        # What ran before the hour runs through it, but for the changes within.
        (F.min_by(F.col("running") - F.col("change"), "at") * HOUR_US + F.sum(F.col("change") * (F.col("hour") + HOUR_US - F.col("at")))).alias("active_us"),
    )
    return per_hour.where("active_us > 0").select(
        F.timestamp_micros("hour").alias("hour"),
        F.col("peak.running").alias("peak_appliances"),
        F.timestamp_micros(-F.col("peak.from")).alias("peak_from"),
        (F.col("active_us") / 1e6).alias("active_seconds"),
    )


def finished_runs(sessions: DataFrame, intervals: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Each finish that an appliance reported, with the run that it ended: the last
    session that had begun by then. NULL program and start if there is none."""
    finishes = intervals.where((F.col("alert_key") == profile.program_finished) & (F.col("episode") >= 1)).select(
        "appliance_id", F.col("start_time").alias("finished_at"), F.unix_micros("start_time").alias("at"))
    begun = sessions.select(
        "appliance_id", F.unix_micros("trigger_time").alias("at"), F.coalesce("session_id", F.lit(-1)).alias("tie"),
        F.struct("program", F.col("start_time").alias("started_at")).alias("mark"))
    return with_latest(finishes, begun, ["appliance_id"], profile.scan_chunk_s if chunked else None).select(
        "appliance_id", "finished_at", "mark.program", "mark.started_at")


def maintenance_forecast(sessions: DataFrame, intervals: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Per appliance and alert: how many runs a cycle from one alert to the next takes
    on average, how many there were since the last alert, and how many are left.

    Runs are counted once along each appliance's history. A cycle's runs are then the
    difference of that count between two alerts, so all complete cycles together need
    only the first and the last alert, and cycles without a run are included.
    """
    runs = sessions.select("appliance_id", F.unix_micros("trigger_time").alias("at"), F.lit(1).alias("run"), F.lit(None).cast("string").alias("alert_key"))
    alerts = intervals.where("episode >= 1").select("appliance_id", F.unix_micros("start_time").alias("at"), F.lit(0), "alert_key")
    # At equal times the alert comes first: a run that begins with it is the next cycle's.
    size = profile.scan_chunk_s * 1_000_000 if chunked else None
    rows = runs.union(alerts).withColumn("_span", bucket(F.col("at"), size))
    counted = OrderedScan(["appliance_id"], ["at", "run", "alert_key"], "_span" if chunked else None).apply(rows, ScanOps(total={"runs": F.col("run")}))
    cycles = counted.where("run = 0").groupBy("appliance_id", "alert_key").agg(
        F.max("at").alias("last"), (F.count("*") - 1).alias("cycles"), F.min("runs").alias("first_runs"), F.max("runs").alias("last_runs"))
    total = sessions.groupBy("appliance_id").agg(F.count("*").alias("n"))
    mean = F.when(F.col("cycles") > 0, (F.col("last_runs") - F.col("first_runs")) / F.col("cycles"))
    since = F.coalesce(F.col("n"), F.lit(0)) - F.col("last_runs")
    return cycles.join(total, "appliance_id", "left").select(
        "appliance_id", "alert_key", F.timestamp_micros("last").alias("last_alert"), "cycles",
        mean.alias("runs_per_cycle"), since.alias("runs_since"), (mean - since).alias("runs_left"))


def _with_sid(rows: DataFrame) -> DataFrame:
    """Session rows with ``sid``, a session id that is never NULL; only active rows contribute."""
    return rows.withColumns({"sid": F.coalesce("session_id", F.lit(-1)), "contributes": F.col("is_active") & F.col("contributes")}).drop("session_id")


def running_programs(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """The appliances that run a program by their last row, with its program, start and
    expected end: the last remaining time that the run announced, from then on."""
    data, remaining = F.col("data"), F.from_json("data_json", "map<string,variant>")[profile.remaining_time]
    rows = pinned(_with_sid(activity.session_rows(
        events, profile, chunked,
        (F.size(data) > 0).alias("contributes"),
        F.substring_index(data[profile.active_program], ".", -1).alias("program"),
        F.when(data[profile.operation_state] == profile.run_state, F.col("timestamp")).alias("run_at"),
        F.when(J.is_number(remaining), remaining.try_cast("double")).alias("remaining"),
    )))
    announced = F.when(F.col("remaining").isNotNull(), F.struct("timestamp", "event", "remaining"))
    sessions = rows.where("contributes").groupBy("appliance_id", "sid").agg(
        F.min("program").alias("program"), F.coalesce(F.min("run_at"), F.min("timestamp")).alias("started_at"), F.max(announced).alias("announced"))
    last = rows.groupBy("appliance_id").agg(F.max(F.struct("timestamp", "event", "is_active", "sid")).alias("last")).where("last.is_active")
    end = F.unix_micros("announced.timestamp") + F.round(F.col("announced.remaining") * 1e6).cast("long")
    return last.select("appliance_id", "last.sid", F.col("last.timestamp").alias("last_seen")).join(sessions, ["appliance_id", "sid"], "left").select(
        "appliance_id", "program", "started_at", F.timestamp_micros(end).alias("expected_end"), "last_seen")


def session_outcomes(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Each session with its program and how it ended: finished, aborted, disconnected
    or none of these.

    A session's ending goes from its last contributing row to the next session. The
    appliance reports a finish there; a disconnect ends the session if it is the first
    inactive row. An abort shows within the session itself.
    """
    data, says = F.col("data"), lambda condition: F.coalesce(condition, F.lit(False))
    rows = pinned(_with_sid(activity.session_rows(
        events, profile, chunked,
        (F.size(data) > 0).alias("contributes"),
        F.substring_index(data[profile.active_program], ".", -1).alias("program"),
        says(data[profile.operation_state] == profile.operation_state_prefix + "Aborting").alias("aborting"),
        says((F.col("event") == "EVENT") & (data[profile.program_finished] == profile.present_state)).alias("finish"),
    )))
    sessions = rows.where("contributes").groupBy("appliance_id", "sid").agg(
        F.min("timestamp").alias("begin"), F.max("timestamp").alias("end"), F.min("program").alias("program"), F.max("aborting").alias("aborted"))
    size = profile.scan_chunk_s if chunked else None
    sessions = sessions.withColumn("_span", bucket(F.unix_micros("begin"), size and size * 1_000_000))
    sessions = OrderedScan(["appliance_id"], ["sid"], "_span" if size else None).apply(sessions, ScanOps(following={"next": F.col("begin")}))
    marks = sessions.select("appliance_id", F.unix_micros("end").alias("at"), F.col("sid").alias("tie"), F.struct("sid", "next").alias("mark"))
    after = rows.select("appliance_id", "timestamp", "event", "is_active", "finish", F.unix_micros("timestamp").alias("at"))
    endings = with_latest(after, marks, ["appliance_id"], size).where("mark is not null and (mark.next is null or timestamp < mark.next)")
    ended = endings.groupBy("appliance_id", F.col("mark.sid").alias("sid")).agg(
        F.max("finish").alias("finished"), F.min(F.when(~F.col("is_active"), F.struct("timestamp", "event")))["event"].alias("stopped_by"))
    outcome = F.when(F.col("finished"), "finished").when(F.col("aborted"), "aborted").when(F.col("stopped_by") == "DISCONNECTED", "disconnected")
    return sessions.join(ended, ["appliance_id", "sid"], "left").select(
        "appliance_id", F.when(F.col("sid") >= 0, F.col("sid")).alias("session_id"), "program", outcome.alias("outcome"))


def session_health_by_program(events: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Per program: sessions, and how many and which share finished, were aborted, or
    ended with a disconnect."""
    outcomes = ("finished", "aborted", "disconnected")
    counted = session_outcomes(events, profile, chunked).groupBy("program").agg(
        F.count("*").alias("sessions"), *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
    return counted.select("*", *((F.col(name) / F.col("sessions")).alias(f"{name}_share") for name in outcomes))
