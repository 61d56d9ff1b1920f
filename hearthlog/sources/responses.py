"""Answers to follow-up requests, and the program support they reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J
from hearthlog.profile import DEFAULT_PROFILE, Profile

ENVELOPE_REQUESTS = ("STATUS", "SETTINGS", "ACTIVE-PROGRAM", "SELECTED-PROGRAM")
AVAILABLE_PROGRAMS = "AVAILABLE-PROGRAMS"


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Every response with its body parsed.

    A body is valid when it is a JSON object with exactly one top-level key,
    ``data`` or ``error``. ``data_v`` and ``error_v`` hold that value.
    """
    parsed = J.with_parsed(responses, "body", "_v")
    staged = parsed.select("*", J.top_keys(F.col("_v")).alias("_keys"))
    valid = (
        F.col("_keys").isNotNull()
        & (F.size("_keys") == 1)
        & (F.array_contains("_keys", "data") | F.array_contains("_keys", "error"))
    )
    data_v = F.when(F.array_contains("_keys", "data"), J.get(F.col("_v"), "$.data"))
    error_v = F.when(F.array_contains("_keys", "error"), J.get(F.col("_v"), "$.error"))
    return staged.select(
        *responses.columns,
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(~J.is_json_null(data_v), data_v).alias("data_v"),
        F.when(~J.is_json_null(error_v), error_v).alias("error_v"),
    )


def judged_responses(responses: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every answer, with ``reason``: NULL for a usable one, else why it is rejected.

    Status, settings and program answers are ``<request>-REQUEST`` envelopes. Answers
    about available programs are none, so their ``event`` is NULL; they are rejected
    if they can't be read or are errors without a fixed meaning.
    """
    relevant = responses.where(F.col("request").isin(*ENVELOPE_REQUESTS, AVAILABLE_PROGRAMS))
    parsed = parse_bodies(relevant)
    ek = J.get(F.col("error_v"), "$.key", "string")
    programs_ok = J.get(F.col("data_v"), "$.programs", "array<variant>").isNotNull()
    reason = (
        F.when(~F.col("valid"), F.lit("unparsable"))
        .when(
            (F.col("request") == AVAILABLE_PROGRAMS)
            & F.col("error_v").isNotNull()
            & ~F.coalesce(ek, F.lit("")).isin(profile.unsupported_operation, profile.offline, profile.wrong_operation_state),
            F.lit("error_answer"),
        )
        .when((F.col("request") == AVAILABLE_PROGRAMS) & F.col("error_v").isNull() & ~programs_ok, F.lit("unparsable"))
    )
    return parsed.select(
        "response_id",
        "feed_id",
        "appliance_id",
        F.when(F.col("request").isin(*ENVELOPE_REQUESTS), F.concat(F.col("request"), F.lit("-REQUEST"))).alias("event"),
        F.col("received_at").alias("timestamp"),
        "received_at",
        "data_v",
        "error_v",
        F.lit("api_responses").alias("source"),
        F.col("response_id").alias("source_id"),
        F.lit(0).alias("item"),
        reason.alias("reason"),
    )


def response_envelopes(responses: DataFrame) -> DataFrame:
    """The usable status, settings and program answers as envelopes."""
    asked = responses.where(F.col("request").isin(*ENVELOPE_REQUESTS))
    return judged_responses(asked).where("reason is null").drop("source", "source_id", "item", "reason")


def wrapped_columns() -> list:
    """Columns of a wrapped answer."""
    return ["response_id", "feed_id", "appliance_id", "event", "timestamp", J.as_json(F.col("data_v")).alias("data"), J.as_json(F.col("error_v")).alias("error")]


def wrap_responses(responses: DataFrame) -> DataFrame:
    return response_envelopes(responses).select(*wrapped_columns())


def program_support(responses: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Whether each appliance supports programs, from its first definitive
    available-programs answer (ordered by received_at, then response_id).

    A program list is definitive, and so is UnsupportedOperation (an empty
    list). Offline and WrongOperationState answers decide nothing. Later
    answers do not change the row. The aggregation is a min_by per appliance,
    which combines map-side, so a chatty appliance does not skew it.
    """
    parsed = parse_bodies(responses.where(F.col("request") == AVAILABLE_PROGRAMS)).where("valid")
    ek = J.get(F.col("error_v"), "$.key", "string")
    listed = J.get(F.col("data_v"), "$.programs", "array<variant>")
    programs = (
        F.when(F.col("error_v").isNull() & listed.isNotNull(), F.transform(listed, lambda p: J.get(p, "$.key", "string")))
        .when(ek == profile.unsupported_operation, F.array().cast("array<string>"))
    )
    definitive = parsed.select("appliance_id", "received_at", "response_id", programs.alias("programs")).where(
        F.col("programs").isNotNull()
    )
    first = definitive.groupBy("appliance_id").agg(
        F.min_by(F.struct("received_at", "programs"), F.struct("received_at", "response_id")).alias("f")
    )
    return first.select(
        "appliance_id",
        F.col("f.received_at").alias("decided_at"),
        F.col("f.programs").alias("programs"),
        (F.size("f.programs") > 0).alias("supported"),
    )


def with_outcomes(responses: DataFrame) -> DataFrame:
    """Adds ``outcome`` to each answer: data, the error key, or invalid."""
    parsed = parse_bodies(responses)
    ek = J.get(F.col("error_v"), "$.key", "string")
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("error_v").isNotNull(), F.coalesce(ek, F.lit("invalid")))
        .otherwise(F.lit("data"))
    )
    return parsed.select(*responses.columns, outcome.alias("outcome"))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Answers per request type and outcome."""
    return with_outcomes(responses).groupBy("request", "outcome").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("appliance_id").alias("appliances")
    )
