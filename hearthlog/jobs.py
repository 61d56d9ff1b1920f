"""Batch jobs: each reads the tables it needs from a folder and returns a
DataFrame. Every job is a function of (spark, data_dir) so that it can be
scheduled on its own; the operators it composes live in ``sources`` and
``operators``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hearthlog.operators import activity, alerts, dedupe, flatten, health, payload, reconcile, reports, requests, runs, state
from hearthlog.plans import store
from hearthlog.sources import archive, feeds, listings, responses
from hearthlog.tables import (
    API_RESPONSES,
    APPLIANCE_LISTINGS,
    ARCHIVE_LINES,
    EVENT_STORE,
    STREAM_FRAMES,
    new_work_dir,
    read_table,
)


def _lines(spark, d):
    return read_table(spark, d, ARCHIVE_LINES)


def _frames(spark, d):
    return read_table(spark, d, STREAM_FRAMES)


def _responses(spark, d):
    return read_table(spark, d, API_RESPONSES)


def _listings(spark, d):
    return read_table(spark, d, APPLIANCE_LISTINGS)


def _events(spark, d):
    return read_table(spark, d, EVENT_STORE)


def _registry(spark, d):
    return listings.appliance_registry(_listings(spark, d))


def _support(spark, d):
    return responses.program_support(_responses(spark, d))


# Ingest ---------------------------------------------------------------------
def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.registry_changes(_listings(spark, data_dir))


def program_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return _support(spark, data_dir)


def classify_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.classify_envelopes(_lines(spark, data_dir))


def to_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.to_event_rows(archive.archive_envelopes(_lines(spark, data_dir)))


def archive_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.archive_event_rows(archive.archive_envelopes(_lines(spark, data_dir)))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_events(archive_event_rows(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.duplicate_conflicts(archive_event_rows(spark, data_dir))


# Event-table views -----------------------------------------------------------
def label_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.label_activity(_events(spark, data_dir))


def fill_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fill_activity(_events(spark, data_dir))


def provisional_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.provisional_sessions(_events(spark, data_dir))


def fill_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fill_program(_events(spark, data_dir))


def assign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.assign_sessions(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(_events(spark, data_dir))


def session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_details(_events(spark, data_dir))


def alert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_observations(_events(spark, data_dir))


def alert_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_kinds(_events(spark, data_dir))


def close_alerts_on_disconnect(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.close_alerts_on_disconnect(_events(spark, data_dir))


def number_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.number_alert_episodes(_events(spark, data_dir))


def alert_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_intervals(_events(spark, data_dir))


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.open_alerts(_events(spark, data_dir))


def alert_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_statistics(_events(spark, data_dir))


def explode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.explode_payload(_events(spark, data_dir))


def appliance_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.appliance_types(_events(spark, data_dir))


def appliance_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.appliance_current_state(_events(spark, data_dir))


def operation_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.operation_state_timeline(_events(spark, data_dir))


def connectivity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.connectivity_intervals(_events(spark, data_dir))


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.setting_changes(_events(spark, data_dir))


# Reports ---------------------------------------------------------------------
def session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return reports.session_alerts(activity.session_summary(ev), alerts.alert_intervals(ev))


def remaining_time_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.remaining_time_accuracy(_events(spark, data_dir))


def program_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.program_usage(activity.session_summary(_events(spark, data_dir)))


def daily_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_time(_events(spark, data_dir))


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return reports.fleet_daily_summary(ev, activity.session_summary(ev), alerts.alert_intervals(ev))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.archive_quality_report(_lines(spark, data_dir))


def approx_daily_active_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_daily_active_appliances(archive.archive_envelopes(_lines(spark, data_dir)))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_session_duration_quantiles(activity.session_summary(_events(spark, data_dir)))


def approx_heavy_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavy_appliances(archive.archive_envelopes(_lines(spark, data_dir)))


# Requests and health -----------------------------------------------------------
def derive_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.derive_triggers(_events(spark, data_dir))


def initial_requests(spark: SparkSession, data_dir: str, appliance: str | None = None) -> DataFrame:
    return requests.initial_requests(_registry(spark, data_dir), appliance)


def gate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.gate_requests(
        requests.derive_triggers(_events(spark, data_dir)), _registry(spark, data_dir), _support(spark, data_dir)
    )


def throttle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.throttle_requests(gate_requests(spark, data_dir))


def follow_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the request plan, and beside it the triggers of appliances that no feed has
    registered; returns the plan."""
    work, registry = new_work_dir(spark, "follow-up-plan"), _registry(spark, data_dir)
    plan = requests.follow_up_plan(_events(spark, data_dir), registry, _support(spark, data_dir))
    plan.write.parquet(os.path.join(work, "plan"))
    unknown = requests.unregistered_triggers(requests.derive_triggers(_events(spark, data_dir)), registry)
    unknown.write.parquet(os.path.join(work, "unregistered"))
    return spark.read.parquet(os.path.join(work, "plan"))


def unregistered_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.unregistered_appliances(_events(spark, data_dir), _registry(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.request_outcomes(_responses(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.feed_silences(_frames(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.late_arrival_report(_frames(spark, data_dir), _responses(spark, data_dir))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    env = feeds.feed_envelopes(_frames(spark, data_dir), _responses(spark, data_dir))
    return health.event_counts(health.count_envelopes(env), _registry(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str, as_of: float = 1759104000.0) -> DataFrame:
    return health.feed_health(_frames(spark, data_dir), _listings(spark, data_dir), _registry(spark, data_dir), as_of)


def feed_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.feed_uptime(_frames(spark, data_dir))


# Program runs --------------------------------------------------------------------
def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.peak_concurrent_runs(_events(spark, data_dir))


def session_health_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.session_health_by_program(_events(spark, data_dir))


def live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table of the live capture, as the continuous watch builds it."""
    envelopes = feeds.feed_envelopes(_frames(spark, data_dir), _responses(spark, data_dir))
    return store.first_arrivals(store.event_rows_from_envelopes(envelopes, feeds.arrival_order()), 4)


def reconcile_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events against the archive and against the live capture."""
    return reconcile.reconcile_event_copies(
        {"store": _events(spark, data_dir), "archive": dedupe_events(spark, data_dir), "capture": live_events(spark, data_dir)})


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which programs ran on each appliance, and when: sessions of the
    archive merged onto the stored event table."""
    from hearthlog.plans import loads

    return loads.merged_sessions(spark, data_dir)

