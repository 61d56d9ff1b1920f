"""The JSON-lines archive: one envelope per line, files split by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J

ENVELOPE_KEYS = ("appliance_id", "event", "timestamp", "data", "error")

# Status of a line after parsing.
EMPTY, UNTIMED, UNPARSABLE, VALID = "empty", "untimed", "unparsable", "valid"
# A line that Spark can't hold as parsed JSON, though it may be valid.
TOO_LARGE, SIZE_LIMIT = "too_large", 128 * 1024 * 1024


def payload_text(v):
    """JSON text of a payload or error value; NULL when absent, JSON null or
    an empty object."""
    obj = v.try_cast("map<string,variant>")
    return (
        F.when(v.isNull() | J.is_json_null(v), F.lit(None))
        .when(obj.isNotNull() & (F.size(obj) == 0), F.lit(None))
        .otherwise(J.as_json(v))
    )


def payload_value(v):
    """The same rule as ``payload_text``, keeping the VARIANT."""
    obj = v.try_cast("map<string,variant>")
    return F.when(v.isNull() | J.is_json_null(v), F.lit(None)).when(
        obj.isNotNull() & (F.size(obj) == 0), F.lit(None)
    ).otherwise(v)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every archive line with its parse status and envelope fields.

    A line is valid when it is a JSON object whose keys are among the five
    envelope keys, with ``event`` and ``timestamp`` present; ``event`` must be
    text, ``timestamp`` a number and ``appliance_id`` text or null. Empty
    lines and lines whose timestamp is null are marked, to be skipped.
    """
    allowed = F.array(*[F.lit(k) for k in ENVELOPE_KEYS])
    ts_v = J.get(F.col("_v"), "$.timestamp")
    ev_v = J.get(F.col("_v"), "$.event")
    id_v = J.get(F.col("_v"), "$.appliance_id")
    types_ok = (
        J.is_number(ts_v)
        & (J.kind(ev_v) == "STRING")
        & (id_v.isNull() | J.is_json_null(id_v) | (J.kind(id_v) == "STRING"))
    )
    status = (
        F.when(F.length("line") == 0, F.lit(EMPTY))
        .when(~F.coalesce(F.col("_shape_ok"), F.lit(False)), F.lit(UNPARSABLE))
        .when(J.is_json_null(ts_v), F.lit(UNTIMED))
        .when(~F.coalesce(types_ok, F.lit(False)), F.lit(UNPARSABLE))
        .otherwise(F.lit(VALID))
    )
    parsed = J.with_parsed(lines.select("line_id", "file_name", "line_no", "line"), "line", "_v")
    keys = J.top_keys(F.col("_v"))
    shape_ok = (
        keys.isNotNull()
        & (F.size(F.array_except(keys, allowed)) == 0)
        & F.array_contains(keys, "event")
        & F.array_contains(keys, "timestamp")
    )
    staged = parsed.select("*", shape_ok.alias("_shape_ok"))
    data_v = J.get(F.col("_v"), "$.data")
    error_v = J.get(F.col("_v"), "$.error")
    return staged.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        J.get(F.col("_v"), "$.appliance_id", "string").alias("appliance_id"),
        J.get(F.col("_v"), "$.event", "string").alias("event"),
        J.get(F.col("_v"), "$.timestamp", "double").alias("timestamp"),
        payload_value(data_v).alias("data_v"),
        payload_value(error_v).alias("error_v"),
        J.as_json(F.col("_v")).alias("value"),
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """The lines that aren't skipped, as envelopes, with ``reason``: NULL for a valid
    line, else why it is rejected. ``value`` is the same for equal JSON values."""
    reason = F.when(F.col("status") == UNPARSABLE, F.when(F.octet_length("line") > SIZE_LIMIT, TOO_LARGE).otherwise(UNPARSABLE))
    return parse_lines(lines).where(F.col("status").isin(VALID, UNPARSABLE)).select(
        "*", F.lit("archive_lines").alias("source"), F.col("line_id").alias("source_id"), F.lit(0).alias("item"), reason.alias("reason"))


def archive_envelopes(lines: DataFrame) -> DataFrame:
    """Valid envelopes of the archive, replays included, with VARIANT payloads."""
    return parse_lines(lines).where(F.col("status") == VALID).drop("status", "value")


def log_columns() -> list:
    """Columns of the event log: payloads and errors as JSON text."""
    return [
        "line_id",
        "file_name",
        "line_no",
        "appliance_id",
        "event",
        "timestamp",
        J.as_json(F.col("data_v")).alias("data"),
        J.as_json(F.col("error_v")).alias("error"),
    ]


def read_event_log(lines: DataFrame) -> DataFrame:
    """Typed envelopes of the archive."""
    return archive_envelopes(lines).select(*log_columns())


def error_key(error_v):
    """Key of a non-empty error object, else NULL."""
    return J.get(error_v, "$.key", "string")


def classify_envelopes(lines: DataFrame) -> DataFrame:
    """Request flag and error key of every valid archive envelope."""
    env = archive_envelopes(lines)
    return env.select(
        "line_id",
        "event",
        F.col("event").endswith("-REQUEST").alias("is_request"),
        error_key(F.col("error_v")).alias("error_key"),
    )
