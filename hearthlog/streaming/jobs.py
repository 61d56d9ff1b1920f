"""Streaming jobs: each reads the frame and response tables of a folder as
streams, runs the watch until all input is consumed, and returns the table
it maintains. Give a job the same `folder` again and it resumes from the
checkpoint there, reading only input that is new; without one it starts afresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.operators import activity, health, requests
from hearthlog.plans import store
from hearthlog.sources import listings, responses
from hearthlog.streaming.watch import Watch, read_frames_stream, read_responses_stream
from hearthlog.tables import (
    API_RESPONSES,
    APPLIANCE_LISTINGS,
    EVENT_STORE,
    STREAM_FRAMES,
    new_work_dir,
    pinned,
    read_table,
    table_path,
)


def _watch(spark: SparkSession, data_dir: str, sinks: tuple[str, ...], stored: bool = False,
           appliance: str | None = None, answers: bool = True, folder: str | None = None) -> Watch:
    registry = listings.appliance_registry(read_table(spark, data_dir, APPLIANCE_LISTINGS))
    support = responses.program_support(read_table(spark, data_dir, API_RESPONSES))
    watch = Watch(
        spark,
        folder or new_work_dir(spark, "watch"),
        registry=registry,
        support=support,
        appliance=appliance,
        sinks=sinks,
        stored=read_table(spark, data_dir, EVENT_STORE) if stored else None,
    )
    watch.run(
        read_frames_stream(spark, table_path(data_dir, STREAM_FRAMES)),
        read_responses_stream(spark, table_path(data_dir, API_RESPONSES)) if answers else None,
    )
    return watch


def watch_appliances(spark: SparkSession, data_dir: str, appliance: str | None = None, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("archive", "events", "rejects", "plan"), appliance=appliance, folder=folder)
    return watch.events.read().select("appliance_id", "event", "timestamp", "data_json")


def stream_dedupe(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("events",), stored=True, folder=folder)
    return watch.events.read(with_batch=True).where(F.col("batch") >= 1).select(*store.JDBC_COLUMNS)


def stream_event_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("counts",), folder=folder)
    registry = listings.appliance_registry(read_table(spark, data_dir, APPLIANCE_LISTINGS))
    return health.event_counts(watch.snapshot("counts").read(), registry)


def stream_feed_silences(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("silences",), answers=False, folder=folder)
    return watch.snapshot("silences").read()


def stream_alert_intervals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("alerts",), folder=folder)
    return watch.snapshot("alerts").read()


def stream_appliance_state(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("state",), folder=folder)
    return watch.snapshot("state").read()


def stream_request_plan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("plan",), folder=folder)
    return watch.snapshot("plan").read().select("appliance_id", "request", "timestamp", "event", "throttled")


def stream_session_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    watch = _watch(spark, data_dir, ("events", "sessions"), stored=True, folder=folder)
    return watch.final_refresh().select(*store.SESSION_COLUMNS)


def follow_up_answers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Which planned requests were answered, how fast, and with what outcome."""
    plan = stream_request_plan(spark, data_dir, folder)
    return requests.follow_up_answers(plan, read_table(spark, data_dir, API_RESPONSES))


def stream_finished_runs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each finished program, so that users learn when their laundry is done."""
    return _watch(spark, data_dir, ("finished",), folder=folder).snapshot("finished").read()


def stream_running_programs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Which programs are running now, since when, and until when."""
    return _watch(spark, data_dir, ("running",), folder=folder).snapshot("running").read()


def session_certainty(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How far the times of each live session can be trusted, given its feed's silences."""
    sessions = pinned(activity.session_summary(_watch(spark, data_dir, ("events",), folder=folder).events.read()))
    registry = listings.appliance_registry(read_table(spark, data_dir, APPLIANCE_LISTINGS))
    return health.session_certainty(sessions, read_table(spark, data_dir, STREAM_FRAMES), registry)
