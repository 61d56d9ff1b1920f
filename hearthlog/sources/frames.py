"""Captured server-sent-event chunks: one or more frames per chunk.

A frame is a group of ``event:``, ``data:`` and ``id:`` lines ended by an empty
line. Lines lose one trailing carriage return; other lines (comments, typos)
are ignored, and the last line of each prefix wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json as J

WHITESPACE = " \t\n\r\f\x0b"


def _drop_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _last_with_prefix(lines: Column, prefix: str) -> Column:
    matching = F.filter(lines, lambda l: l.startswith(prefix))
    return F.try_element_at(matching, F.lit(-1))


def split_frames(chunks: DataFrame) -> DataFrame:
    """One row per frame: frame_index is its 0-based position in the chunk."""
    lines = F.split(F.col("frame"), "\n")
    normal = F.array_join(F.transform(lines, _drop_cr), "\n")
    pieces = F.filter(F.split(normal, "\n\n"), lambda p: F.length(p) > 0)
    return chunks.select(
        "frame_id", "feed_id", "received_at", F.posexplode(pieces).alias("frame_index", "text")
    ).withColumn("frame_index", F.col("frame_index").cast("int"))


def parse_frames(chunks: DataFrame) -> DataFrame:
    """Every frame with its decode status, kind, appliance id and payload."""
    frames = split_frames(chunks)
    lines = F.split(F.col("text"), "\n")
    ev_line = _last_with_prefix(lines, "event:")
    id_line = _last_with_prefix(lines, "id:")
    data_line = _last_with_prefix(lines, "data:")
    staged = frames.select(
        "frame_id",
        "frame_index",
        "feed_id",
        "received_at",
        F.btrim(F.substr(ev_line, F.lit(7)), F.lit(WHITESPACE)).alias("event"),
        F.btrim(F.substr(id_line, F.lit(4)), F.lit(WHITESPACE)).alias("appliance_id"),
        F.substr(data_line, F.lit(6)).alias("_data_text"),
    )
    has_data = F.col("_data_text").isNotNull() & (F.length("_data_text") > 0)
    staged = J.with_parsed(staged, "_data_text", "_data_raw")
    status = (
        F.when(F.col("event").isNull(), F.lit("no_event"))
        .when(has_data & F.col("_data_raw").isNull(), F.lit("unparsable"))
        .otherwise(F.lit("valid"))
    )
    return staged.select(
        "frame_id",
        "frame_index",
        "feed_id",
        "received_at",
        "event",
        "appliance_id",
        status.alias("status"),
        F.when(~J.is_json_null(F.col("_data_raw")), F.col("_data_raw")).alias("data_v"),
    )


def judged_frames(chunks: DataFrame) -> DataFrame:
    """Every frame as an envelope, with ``reason``: NULL for a valid frame, else why it
    is rejected. The time of receipt is the timestamp."""
    return parse_frames(chunks).select(
        "frame_id",
        "frame_index",
        "feed_id",
        "received_at",
        "event",
        "appliance_id",
        F.col("received_at").alias("timestamp"),
        "data_v",
        F.lit(None).cast("variant").alias("error_v"),
        F.lit("stream_frames").alias("source"),
        F.col("frame_id").alias("source_id"),
        F.col("frame_index").alias("item"),
        F.when(F.col("status") != "valid", F.col("status")).alias("reason"),
    )


def frame_envelopes(chunks: DataFrame) -> DataFrame:
    """The valid frames as envelopes."""
    return judged_frames(chunks).where("reason is null").drop("source", "source_id", "item", "reason")


def decoded_columns() -> list:
    """Columns of a decoded frame."""
    return ["frame_id", "frame_index", "feed_id", "received_at", "event", "appliance_id", J.as_json(F.col("data_v")).alias("data")]


def decode_stream_frames(chunks: DataFrame) -> DataFrame:
    return frame_envelopes(chunks).select(*decoded_columns())
