"""Continuous ingest of captured frames and responses with Structured Streaming.

Frames and responses are read as streams and unioned in one raw schema, so
that each micro-batch still sees malformed rows. ``foreachBatch`` then runs the
batch operators of this package on every micro-batch:

- every envelope is appended to the JSON-lines archive, by UTC day;
- malformed frames and responses are quarantined;
- keys not stored yet are appended to the event table (replays add nothing);
- derived tables (follow-up plan, alert intervals, appliance state, feed
  silences, envelope counts, sessions) are brought up to date.

Every output of batch ``b`` is written where batch ``b`` owns it (its own
partitions, or version ``b`` of a table), so a batch replayed after a
failure rewrites the same rows. The derived tables are kept in parts, and a batch
replaces only the parts of the appliances or feeds it touched. The request plan is
continued from each appliance's earliest new event; the other tables are recomputed
over the touched appliances' stored history. Rows therefore do not depend on batch
boundaries or arrival order. The stream's checkpoint records which input has been
consumed, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlog.functions.scan import parts_for
from hearthlog.functions.time import ts_seconds, utc_day
from hearthlog.operators import activity, alerts, health, requests, runs, state
from hearthlog.plans import store
from hearthlog.profile import DEFAULT_PROFILE, Profile
from hearthlog.sources import feeds
from hearthlog.tables import pinned

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("feed_id", T.StringType()),
        T.StructField("received_at", T.DoubleType()),
        T.StructField("frame", T.StringType()),
    ]
)
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("feed_id", T.StringType()),
        T.StructField("appliance_id", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("received_at", T.DoubleType()),
        T.StructField("body", T.StringType()),
    ]
)

SINKS = ("archive", "events", "rejects", "plan", "alerts", "state", "silences", "counts", "sessions", "finished", "running")

# Sinks that need the event table.
EVENT_SINKS = {"events", "plan", "alerts", "state", "sessions", "finished", "running"}

# Tables kept in parts: the plan by day, the others by a hash of their key.
PART_TABLES = {"plan", "alerts", "state", "silences", "finished", "running"}


def day_part(at: Column) -> Column:
    return F.date_format(utc_day(at), "yyyy-MM-dd")


class NoSinkConfigured(ValueError):
    """Raised when a watch is started without any output."""


def raw_frames(frames: DataFrame) -> DataFrame:
    return frames.select(
        F.lit("stream_frames").alias("source"),
        F.col("frame_id").alias("row_id"),
        "feed_id",
        "received_at",
        F.lit(None).cast("string").alias("appliance_id"),
        F.lit(None).cast("string").alias("request"),
        F.col("frame").alias("text"),
    )


def raw_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        F.lit("api_responses").alias("source"),
        F.col("response_id").alias("row_id"),
        "feed_id",
        "received_at",
        "appliance_id",
        "request",
        F.col("body").alias("text"),
    )


def split_raw(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    frames = batch.where(F.col("source") == "stream_frames").select(
        F.col("row_id").alias("frame_id"), "feed_id", "received_at", F.col("text").alias("frame")
    )
    responses = batch.where(F.col("source") == "api_responses").select(
        F.col("row_id").alias("response_id"),
        "feed_id",
        "appliance_id",
        "request",
        "received_at",
        F.col("text").alias("body"),
    )
    return frames, responses


@dataclass
class Watch:
    """A continuous ingest job writing under ``root``.

    ``registry`` and ``support`` are the appliance registry and program
    support used to gate follow-up requests; ``appliance`` keeps only that
    appliance's envelopes (keep-alives always pass); ``stored`` seeds the
    event table with rows already stored elsewhere.
    """

    spark: SparkSession
    root: str
    registry: DataFrame | None = None
    support: DataFrame | None = None
    appliance: str | None = None
    sinks: tuple[str, ...] = ("archive", "events", "rejects", "plan")
    stored: DataFrame | None = None
    profile: Profile = DEFAULT_PROFILE
    refresh_every_s: float | None = None

    def __post_init__(self):
        self._tables: dict[str, store.SnapshotTable] = {}
        if not self.sinks:
            raise NoSinkConfigured("a watch needs at least one sink")
        unknown = set(self.sinks) - set(SINKS)
        if unknown:
            raise ValueError(f"unknown sinks: {sorted(unknown)}")
        self.events = store.EventTable(self.spark, self.path("events"))
        if self.stored is not None and not self.events.exists():
            self.events.replace_all(self.stored, batch=0)
        if self.refresh_every_s is None:
            self.refresh_every_s = self.profile.session_refresh_s

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def snapshot(self, name: str) -> store.SnapshotTable:
        """A derived table. It is kept as one object, which knows what it wrote."""
        if name not in self._tables:
            kind = store.PartTable if name in PART_TABLES else store.SnapshotTable
            self._tables[name] = kind(self.spark, self.path(name))
        return self._tables[name]

    # Micro-batch -----------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        try:
            self._process(raw, int(batch_id))
        finally:
            raw.unpersist()

    def _process(self, raw: DataFrame, batch_id: int) -> None:
        for table in self._tables.values():
            table.forget_before(batch_id)
        frames, responses = split_raw(raw)
        env = feeds.feed_envelopes(frames, responses)
        if self.appliance is not None:
            env = env.where((F.col("appliance_id") == self.appliance) | (F.col("event") == "KEEP-ALIVE"))
        if "archive" in self.sinks:
            store.write_event_archive(env, self.path("archive"), batch_id)
        if "rejects" in self.sinks:
            store.write_rejects(feeds.reject_malformed(None, frames, responses, None, self.profile),
                                self.path("rejects"), batch_id)
        if "counts" in self.sinks:
            self._counts(env, frames, batch_id)
        if "silences" in self.sinks:
            self._silences(frames, batch_id)
        if not EVENT_SINKS & set(self.sinks):
            return
        table_batch = batch_id + 1
        rows = store.event_rows_from_envelopes(env, feeds.arrival_order(), self.profile)
        candidates = store.first_arrivals(rows, 4, parts_for(raw))
        new = self.events.new_rows(candidates, table_batch).checkpoint(eager=True)
        self.events.write_batch(new, table_batch)
        touched = new.select("appliance_id").distinct()
        history = self.events.read()
        if "plan" in self.sinks:
            self._plan(new, batch_id)
        own = history.join(touched, "appliance_id", "left_semi")
        if "alerts" in self.sinks:
            self._replace("alerts", alerts.alert_intervals(own, self.profile), touched, "appliance_id", batch_id)
        if "finished" in self.sinks:
            sessions, intervals = pinned(activity.session_summary(own, self.profile)), pinned(alerts.alert_intervals(own, self.profile))
            self._replace("finished", runs.finished_runs(sessions, intervals, self.profile), touched, "appliance_id", batch_id)
        if "running" in self.sinks:
            self._replace("running", runs.running_programs(own, self.profile), touched, "appliance_id", batch_id)
        if "state" in self.sinks:
            self._state(new, batch_id)
        if "sessions" in self.sinks:
            self._maybe_refresh(history, batch_id)

    def _replace(self, name: str, recomputed: DataFrame, touched: DataFrame, key: str, batch_id: int) -> None:
        """Replaces the rows of the touched keys, in the parts that hold these keys."""
        table, part = self.snapshot(name), store.hash_part(key)
        parts = [r.part for r in touched.select(part.alias("part")).distinct().collect()]
        previous = table.read_parts(parts, batch_id)
        merged = recomputed if previous is None else previous.join(touched, key, "left_anti").unionByName(recomputed)
        table.replace(merged.withColumn("part", part), parts, batch_id)

    def _plan(self, new: DataFrame, batch_id: int) -> None:
        """Plans each touched appliance's requests anew from its earliest new event on.

        Earlier requests stay as they are. The last of each type within the throttle
        interval goes in again, as one that is always kept, and so restarts the throttle
        where it stood.
        """
        table, at = self.snapshot("plan"), F.col("timestamp")
        since = pinned(new.where("appliance_id != ''").groupBy("appliance_id").agg(F.min("timestamp").alias("since")))
        wait = F.make_dt_interval(secs=F.lit(self.profile.throttle_s))
        days = since.agg(day_part(F.min("since")).alias("first"), day_part(F.min("since") - wait).alias("before")).first()
        later = self.events.read(from_day=days.first).join(since, "appliance_id").where(at >= F.col("since"))
        gated = requests.gate_requests(requests.derive_triggers(later, self.profile), self.registry, self.support)
        due = gated.where("verdict = 'kept'").select("appliance_id", "request", "timestamp", "event", "seq", "throttled")
        recent = [part for part in table.newest(batch_id) if days.first and part >= days.before]
        planned = table.read_parts(recent, batch_id)
        if planned is not None:
            earlier = planned.join(since, "appliance_id").where((at < F.col("since")) & (at > F.col("since") - wait))
            last = earlier.groupBy("appliance_id", "request").agg(F.max("timestamp").alias("timestamp"))
            due = due.unionByName(last.select("*", F.lit("").alias("event"), F.lit(0).alias("seq"), F.lit(False).alias("throttled")))
        kept = pinned(requests.throttle(due, self.profile).where("seq > 0").select("appliance_id", "request", "timestamp", "event", "throttled"))
        part = day_part(at).alias("part")
        changed = kept.select(part)
        if planned is not None:
            changed = changed.union(planned.join(since, "appliance_id").where(at >= F.col("since")).select(part))
        parts = [r.part for r in changed.distinct().collect()]
        previous = table.read_parts(parts, batch_id)
        if previous is not None:
            stays = previous.join(since, "appliance_id", "left").where(F.col("since").isNull() | (at < F.col("since"))).drop("since")
            kept = kept.unionByName(stays)
        table.replace(kept.withColumn("part", part), parts, batch_id)

    def _state(self, new: DataFrame, batch_id: int) -> None:
        """Latest value per appliance and key, upserted with this batch."""
        fresh = state.typed_entries(new.where(F.col("appliance_id") != "")).select(
            "appliance_id", "key", "value_json", "timestamp", "event"
        )
        touched = fresh.select("appliance_id").distinct()
        parts = [r.part for r in touched.select(store.hash_part("appliance_id").alias("part")).distinct().collect()]
        previous = self.snapshot("state").read_parts(parts, batch_id)
        if previous is not None:
            own = previous.join(touched, "appliance_id", "left_semi").withColumnRenamed("updated_at", "timestamp")
            fresh = own.select(*fresh.columns).unionByName(fresh)
        self._replace("state", state.latest_values(fresh), touched, "appliance_id", batch_id)

    def _counts(self, env: DataFrame, frames: DataFrame, batch_id: int) -> None:
        """Envelope counts and last frame time per feed, added to the totals."""
        counts = self.snapshot("counts")
        batch_counts = health.count_envelopes(env)
        previous = counts.read_before(batch_id)
        if previous is not None:
            batch_counts = previous.unionByName(batch_counts)
        total = batch_counts.groupBy("appliance_id", "event").agg(F.sum("n").cast("long").alias("n"))
        counts.publish(total, version=batch_id)
        last = self.snapshot("last_frame")
        batch_last = frames.groupBy("feed_id").agg(F.max("received_at").alias("last_frame_at"))
        previous = last.read_before(batch_id)
        if previous is not None:
            batch_last = previous.unionByName(batch_last)
        last.publish(batch_last.groupBy("feed_id").agg(F.max("last_frame_at").alias("last_frame_at")), version=batch_id)

    def _silences(self, frames: DataFrame, batch_id: int) -> None:
        """Feed gaps, recomputed for the feeds this batch touched."""
        times = frames.select("feed_id", "received_at", "frame_id")
        times.write.mode("overwrite").parquet(os.path.join(self.path("frame_times"), f"batch={batch_id}"))
        all_times = self.spark.read.parquet(self.path("frame_times")).where(F.col("batch") <= batch_id)
        touched = times.select("feed_id").distinct()
        own = all_times.join(touched, "feed_id", "left_semi")
        gaps = health.feed_silences(own.select("feed_id", "received_at", "frame_id"), self.profile)
        self._replace("silences", gaps, touched, "feed_id", batch_id)

    def _maybe_refresh(self, history: DataFrame, batch_id: int) -> None:
        """Refreshes the session table when the interval has passed.

        The clock is the event time: the latest timestamp in the event table.
        The time of the last refresh is stored with the snapshots, so the
        interval holds across restarts.
        """
        marks = self.snapshot("refreshed_at")
        now = self._latest(history)
        previous = marks.read_before(batch_id)
        last = previous.agg(F.max("at")).collect()[0][0] if previous is not None else None
        if last is None or now - last >= self.refresh_every_s:
            self._refresh(history, now, batch_id)
        else:
            marks.publish(previous, version=batch_id)

    def _latest(self, history: DataFrame) -> float:
        return float(history.agg(F.max(ts_seconds(F.col("timestamp")))).collect()[0][0] or 0.0)

    def _refresh(self, history: DataFrame, now: float, version: int) -> None:
        store.refresh_sessions(history, self.snapshot("sessions"), self.profile)
        self.snapshot("refreshed_at").publish(self.spark.createDataFrame([(now,)], "at double"), version=version)

    def final_refresh(self) -> DataFrame:
        """One last refresh after the input is consumed. Its time is stored with
        the last batch, so a resumed watch counts the interval from here."""
        history = self.events.read()
        self._refresh(history, self._latest(history), self.snapshot("refreshed_at").current_version() or 0)
        return self.snapshot("sessions").read()

    # Running ---------------------------------------------------------------
    def start(self, frames_stream: DataFrame | None, responses_stream: DataFrame | None,
              available_now: bool = True):
        parts = []
        if frames_stream is not None:
            parts.append(raw_frames(frames_stream))
        if responses_stream is not None:
            parts.append(raw_responses(responses_stream))
        raw = parts[0]
        for p in parts[1:]:
            raw = raw.unionByName(p)
        writer = raw.writeStream.foreachBatch(self.process).option("checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run(self, frames_stream: DataFrame | None, responses_stream: DataFrame | None) -> None:
        query = self.start(frames_stream, responses_stream, available_now=True)
        query.awaitTermination()


def _stream_path(path: str) -> str:
    """A glob that matches ``path``: the file source wants a directory or a
    glob, and a table may be a single Parquet file."""
    return path if not path.endswith(".parquet") else path[:-1] + "[t]"


def read_frames_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_path(path))


def read_responses_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_path(path))
