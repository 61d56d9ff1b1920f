"""Feed health: envelope counts, last frame times, silences, late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.scan import OrderedScan, ScanOps, bucket
from hearthlog.functions.time import MICROS_PER_DAY, epoch_to_micros
from hearthlog.profile import DEFAULT_PROFILE, EVENT_KINDS, Profile

# Kinds that get a zero row for every registered appliance: all but KEEP-ALIVE,
# which is counted once under a NULL appliance id.
PER_APPLIANCE_KINDS = tuple(k for k in EVENT_KINDS if k != "KEEP-ALIVE")

# Width of the id ranges that arrival-order scans are split into.
ID_CHUNK = 100_000


def count_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes per (appliance_id, event); keep-alives under a NULL id."""
    app = F.when(F.col("event") == "KEEP-ALIVE", F.lit(None).cast("string")).otherwise(F.col("appliance_id"))
    return envelopes.groupBy(app.alias("appliance_id"), "event").agg(F.count(F.lit(1)).alias("n"))


def event_counts(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Counts with a zero row per registered appliance and kind.

    The zero rows are a union, then one aggregation, so NULL ids match
    without a null-safe join.
    """
    kinds = F.array(*[F.lit(k) for k in PER_APPLIANCE_KINDS])
    zeros = (
        registry.select("appliance_id")
        .distinct()
        .select("appliance_id", F.explode(kinds).alias("event"), F.lit(0).cast("long").alias("n"))
    )
    keep_alive = counts.sparkSession.createDataFrame([(None, "KEEP-ALIVE", 0)], "appliance_id string, event string, n long")
    return (
        counts.select("appliance_id", "event", F.col("n").cast("long"))
        .unionByName(zeros)
        .unionByName(keep_alive)
        .groupBy("appliance_id", "event")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def feed_health(frames: DataFrame, listings: DataFrame, registry: DataFrame, as_of: float = 1759104000.0) -> DataFrame:
    """Per feed: seconds since its last stream frame at ``as_of`` (-1 when it
    has none) and its number of registered appliances."""
    last = frames.groupBy("feed_id").agg(
        F.max(F.when(F.col("received_at") <= F.lit(as_of), F.col("received_at"))).alias("_last")
    )
    sizes = registry.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_appliances"))
    feeds = frames.select("feed_id").unionByName(listings.select("feed_id")).distinct()
    joined = feeds.join(last, "feed_id", "left").join(sizes, "feed_id", "left")
    return joined.select(
        "feed_id",
        F.coalesce(F.lit(as_of) - F.col("_last"), F.lit(-1.0)).alias("last_frame_age_s"),
        F.coalesce(F.col("n_appliances"), F.lit(0)).cast("long").alias("n_appliances"),
    )


def feed_silences(frames: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Gaps of more than the silence timeout between consecutive frames of a
    feed, ordered by received_at then frame_id; every row counts."""
    width = profile.scan_chunk_s if chunked else None
    rows = frames.select("feed_id", "received_at", "frame_id", bucket(F.col("received_at"), width).alias("_chunk"))
    scan = OrderedScan(["feed_id"], ["received_at", "frame_id"], "_chunk" if width else None)
    with_prev = scan.apply(rows, ScanOps(prev={"_prev": F.struct(F.col("received_at").alias("t"))}))
    gaps = with_prev.where(F.col("received_at") - F.col("_prev.t") > F.lit(profile.feed_silence_s)).select(
        "feed_id",
        F.col("_prev.t").alias("gap_start"),
        F.col("received_at").alias("gap_end"),
        (F.col("received_at") - F.col("_prev.t")).alias("gap_seconds"),
    )
    return gaps_with_counts(gaps)


def feed_stretches(frames: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """(feed_id, begin, end, silent) in microseconds: the time between each row of a
    feed and the one before it. A feed's first row has no stretch before it: its begin is
    NULL. A stretch is silent if it is longer than the silence timeout."""
    rows = frames.select("feed_id", epoch_to_micros(F.col("received_at")).alias("end"), "frame_id")
    rows = rows.withColumn("_chunk", bucket(F.col("end"), profile.scan_chunk_s * 1_000_000 if chunked else None))
    scan = OrderedScan(["feed_id"], ["end", "frame_id"], "_chunk" if chunked else None)
    silent = F.col("end") - F.col("begin") > int(profile.feed_silence_s * 1_000_000)
    return scan.apply(rows, ScanOps(prev={"begin": F.col("end")})).select("feed_id", "begin", "end", silent.alias("silent"))


def feed_uptime(frames: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Per feed and UTC day, from its first row to its last: connected and silent
    seconds, silences, and the connected share.

    Stretches between rows are judged whole and then split at midnight, so a silence
    counts in every day that it covers, also in days without rows.
    """
    day = lambda at: F.floor(at / MICROS_PER_DAY)
    stretches = feed_stretches(frames, profile, chunked)
    days = F.explode(F.sequence(day(F.coalesce("begin", "end")), day(F.col("end"))))
    split = stretches.select("*", days.alias("_day"))
    within = F.least("end", (F.col("_day") + 1) * MICROS_PER_DAY) - F.greatest("begin", F.col("_day") * MICROS_PER_DAY)
    split = split.select("feed_id", "_day", "silent", F.when(F.col("begin").isNotNull(), within).otherwise(0).alias("_us"))
    total = lambda silent: F.sum(F.when(F.coalesce("silent", F.lit(False)) == silent, F.col("_us")).otherwise(0))
    sums = split.groupBy("feed_id", "_day").agg(
        total(False).alias("_connected"), total(True).alias("_silent"), F.count_if(F.col("silent") & (F.col("_us") > 0)).alias("silences"))
    known = F.col("_connected") + F.col("_silent")
    return sums.select(
        "feed_id",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        (F.col("_connected") / 1e6).alias("connected_seconds"),
        (F.col("_silent") / 1e6).alias("silent_seconds"),
        "silences",
        F.when(known > 0, F.col("_connected") / known).alias("uptime"),
    )


def session_certainty(sessions: DataFrame, frames: DataFrame, registry: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """How far the start and end of each session can be trusted, for every feed that has
    its appliance: the silent seconds within it, and the silence before its start and
    after its end, in which the run may really have begun or ended.

    A slack of at most the silence timeout is 0, and one without a feed row on its side is
    NULL. A session whose appliance has no feed keeps one row without measures. Sessions
    meet silences by feed and UTC day, both split at midnight.
    """
    day, slack = lambda at: F.floor(at / MICROS_PER_DAY), int(profile.feed_silence_s * 1_000_000)
    days = lambda begin, end: F.sequence(day(F.col(begin)), day(F.col(end)))
    silences = feed_stretches(frames, profile, chunked).where("silent").select("feed_id", "begin", "end", F.explode(days("begin", "end")).alias("day"))
    at = epoch_to_micros(F.col("received_at"))
    bounds = frames.groupBy("feed_id").agg(F.min(at).alias("opened"), F.max(at).alias("closed"))
    rows = sessions.select("appliance_id", "session_id", "trigger_time", "end_time", F.unix_micros("trigger_time").alias("since"), F.unix_micros("end_time").alias("until"))
    rows = rows.join(registry.select("appliance_id", "feed_id").distinct(), "appliance_id", "left").join(bounds, "feed_id", "left")
    met = rows.select("*", F.explode(days("since", "until")).alias("day")).join(silences, ["feed_id", "day"], "left")
    within = F.least("end", "until", (F.col("day") + 1) * MICROS_PER_DAY) - F.greatest("begin", "since", F.col("day") * MICROS_PER_DAY)
    before = F.when((F.col("begin") < F.col("since")) & (F.col("since") <= F.col("end")), F.col("since") - F.col("begin"))
    after = F.when((F.col("begin") <= F.col("until")) & (F.col("until") < F.col("end")), F.col("end") - F.col("until"))
    sums = met.groupBy("appliance_id", "session_id", "feed_id", "trigger_time", "end_time", "since", "until", "opened", "closed").agg(
        F.sum(F.when(F.col("begin").isNotNull(), F.greatest(within, F.lit(0)))).alias("silent"), F.max(before).alias("before"), F.max(after).alias("after"))
    # Outside the feed's own time the nearest row is its last or first one.
    before = F.when(F.col("since") > F.col("closed"), F.col("since") - F.col("closed")).when(F.col("since") > F.col("opened"), F.coalesce("before", F.lit(0)))
    after = F.when(F.col("until") < F.col("opened"), F.col("opened") - F.col("until")).when(F.col("until") < F.col("closed"), F.coalesce("after", F.lit(0)))
    seconds = lambda us: F.when(us > slack, us / 1e6).when(us.isNotNull(), 0.0)
    return sums.select(
        "appliance_id", "session_id", "feed_id", "trigger_time", "end_time",
        F.when(F.col("feed_id").isNotNull(), F.coalesce("silent", F.lit(0)) / 1e6).alias("silent_seconds"),
        seconds(before).alias("start_slack"), seconds(after).alias("end_slack"))


def gaps_with_counts(gaps: DataFrame) -> DataFrame:
    per_feed = gaps.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_gaps_in_feed"))
    return gaps.join(per_feed, "feed_id")


def late_rows(rows: DataFrame, source: str, id_col: str, chunked: bool = True) -> DataFrame:
    """Rows received before the latest earlier-arriving row of their feed."""
    width = ID_CHUNK if chunked else None
    staged = rows.select("feed_id", F.col(id_col).alias("row_id"), "received_at", bucket(F.col(id_col), width).alias("_chunk"))
    scan = OrderedScan(["feed_id"], ["row_id"], "_chunk" if width else None)
    peaked = scan.apply(staged, ScanOps(peak_before={"_peak": F.col("received_at")}))
    return peaked.where(F.col("received_at") < F.col("_peak")).select(
        F.lit(source).alias("source"),
        "row_id",
        "feed_id",
        "received_at",
        (F.col("_peak") - F.col("received_at")).alias("lateness_seconds"),
    )


def late_arrival_report(frames: DataFrame, responses: DataFrame, chunked: bool = True) -> DataFrame:
    return late_rows(frames, "stream_frames", "frame_id", chunked).unionByName(
        late_rows(responses, "api_responses", "response_id", chunked)
    )


FEED_SILENCES_SQL = """
WITH ordered AS (
  SELECT feed_id, received_at,
         lag(received_at) OVER (PARTITION BY feed_id ORDER BY received_at, frame_id) AS prev_at
  FROM stream_frames
), gaps AS (
  SELECT feed_id, prev_at AS gap_start, received_at AS gap_end, received_at - prev_at AS gap_seconds
  FROM ordered WHERE received_at - prev_at > 120
)
SELECT *, count(*) OVER (PARTITION BY feed_id) AS n_gaps_in_feed FROM gaps
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (
  SELECT 'stream_frames' AS source, frame_id AS row_id, feed_id, received_at,
         max(received_at) OVER (PARTITION BY feed_id ORDER BY frame_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM stream_frames
  UNION ALL
  SELECT 'api_responses', response_id, feed_id, received_at,
         max(received_at) OVER (PARTITION BY feed_id ORDER BY response_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM api_responses
)
SELECT source, row_id, feed_id, received_at, peak - received_at AS lateness_seconds
FROM f WHERE received_at < peak
"""
