"""Live feeds: decoded frames and wrapped responses as one envelope stream.

Arrival order across the two sources is received_at, then frames before
responses, then frame_id or response_id, then frame_index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.operators.flatten import judged_payloads
from hearthlog.sources import frames as frame_source
from hearthlog.sources import listings as listing_source
from hearthlog.sources import responses as response_source
from hearthlog.sources.archive import judged_lines
from hearthlog.profile import DEFAULT_PROFILE, Profile

ENVELOPE_COLUMNS = [
    "source",
    "source_id",
    "item",
    "feed_id",
    "received_at",
    "appliance_id",
    "event",
    "timestamp",
    "data_v",
    "error_v",
]


def feed_envelopes(frames: DataFrame | None, responses: DataFrame | None) -> DataFrame:
    """Envelopes of both live sources with their arrival-order columns."""
    parts = []
    if frames is not None:
        f = frame_source.frame_envelopes(frames).select(
            F.lit("stream_frames").alias("source"),
            F.col("frame_id").alias("source_id"),
            F.col("frame_index").alias("item"),
            "feed_id",
            "received_at",
            "appliance_id",
            "event",
            "timestamp",
            "data_v",
            "error_v",
        )
        parts.append(f)
    if responses is not None:
        r = response_source.response_envelopes(responses).select(
            F.lit("api_responses").alias("source"),
            F.col("response_id").alias("source_id"),
            F.lit(0).alias("item"),
            "feed_id",
            "received_at",
            "appliance_id",
            "event",
            "timestamp",
            "data_v",
            "error_v",
        )
        parts.append(r)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrival_order() -> list:
    """Sort key of feed envelopes in arrival order."""
    rank = F.when(F.col("source") == "stream_frames", F.lit(0)).otherwise(F.lit(1))
    return [F.col("received_at"), rank, F.col("source_id"), F.col("item")]


REJECT_COLUMNS = ["source", "source_id", "item", "reason"]


def reject_malformed(lines: DataFrame | None, frames: DataFrame | None, responses: DataFrame | None,
                     listings: DataFrame | None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every rejected unit of every source, each with its reason. Each source is parsed
    once, and what can be read is flattened in the same pass."""
    judged = []
    if lines is not None:
        judged.append(judged_payloads(judged_lines(lines), profile))
    if frames is not None:
        judged.append(judged_payloads(frame_source.judged_frames(frames), profile))
    if responses is not None:
        judged.append(judged_payloads(response_source.judged_responses(responses, profile), profile))
    if listings is not None:
        judged.append(listing_source.judged_listings(listings))
    return reduce(DataFrame.union, (part.where("reason is not null").select(*REJECT_COLUMNS) for part in judged))


class MalformedInput(Exception):
    """Raised in strict mode when any input unit is rejected."""


def assert_no_rejects(rejects: DataFrame) -> None:
    """Strict mode: fail the job on the first reject."""
    first = rejects.limit(1).collect()
    if first:
        r = first[0]
        raise MalformedInput(f"{r['source']} row {r['source_id']} item {r['item']}: {r['reason']}")
