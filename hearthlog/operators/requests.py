"""Follow-up requests: which answers the collector should ask for, and when.

Events call for requests (triggers). Requests for unregistered appliances are
dropped, and program requests need program support (gating). A throttled
request is dropped when it comes within 300 s of the last kept request of its
type for that appliance; unthrottled requests always go out and reset that
clock (throttling).

The throttle is a sequential fold: whether a request is kept depends on the
last kept one. It is split into independent pieces at natural resets. A new
segment starts at an unthrottled request, at an appliance's first request of a
type, or after a pause of at least the throttle interval since the previous
request of that type (kept or not); such a request is kept whatever came
before, so segments fold independently. Within a segment
the fold is split further by time chunk: a request can only be the first kept
one of a chunk if it is among the rows up to the first one a whole interval
into the chunk, so each chunk first reports, for each such candidate, where a
fold starting there ends; a walk over that small table gives each chunk the
last kept time before it; and every chunk then folds on its own. Each pass is
a sorted ``mapInPandas`` that jumps from one kept request to the next with a
binary search and holds about one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlog.functions.scan import ScanOps, event_scan, time_chunk, with_latest
from hearthlog.functions.time import epoch_to_micros
from hearthlog.profile import DEFAULT_PROFILE, REQUEST_KINDS, REQUEST_TYPES, Profile
from hearthlog.sources.responses import with_outcomes

SEQ = {name: i + 1 for i, name in enumerate(REQUEST_TYPES)}


def _plan(names: tuple[str, ...], throttled: bool) -> Column:
    return F.array(
        *[
            F.struct(F.lit(n).alias("request"), F.lit(SEQ[n]).alias("seq"), F.lit(throttled).alias("throttled"))
            for n in names
        ]
    )


def trigger_plan(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Array of (request, seq, throttled) that an event row calls for."""
    typed = F.from_json(F.col("data_json"), "map<string,variant>")
    local = typed[profile.local_control]
    local_off = (F.schema_of_variant(local) == "BOOLEAN") & (local.cast("boolean") == F.lit(False))
    state = F.col("data")[profile.operation_state]
    event = F.col("event")
    return (
        F.when(event.isin("CONNECTED", "PAIRED"), _plan(REQUEST_TYPES, False))
        .when(event.isin("NOTIFY", "EVENT"), _plan(("status",), True))
        .when((event == "STATUS") & (state == profile.run_state), _plan(("settings", "active_program"), False))
        .when((event == "STATUS") & F.coalesce(local_off, F.lit(False)), _plan(("active_program", "selected_program"), True))
    )


def derive_triggers(events: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    rows = events.where(F.col("appliance_id") != "").select(
        "appliance_id", "event", "timestamp", trigger_plan(profile).alias("_plan")
    )
    return rows.select("appliance_id", "event", "timestamp", F.explode("_plan").alias("r")).select(
        "appliance_id",
        "event",
        "timestamp",
        F.col("r.request").alias("request"),
        F.col("r.seq").cast("int").alias("seq"),
        F.col("r.throttled").alias("throttled"),
    )


def initial_requests(registry: DataFrame, appliance: str | None = None) -> DataFrame:
    """All four requests, unthrottled, for every registered appliance."""
    reg = registry if appliance is None else registry.where(F.col("appliance_id") == appliance)
    return reg.select("feed_id", "appliance_id", F.explode(_plan(REQUEST_TYPES, False)).alias("r")).select(
        "feed_id", "appliance_id", F.col("r.request").alias("request"), F.col("r.seq").cast("int").alias("seq")
    )


PROGRAM_REQUESTS = ("active_program", "selected_program")


def gate_requests(triggers: DataFrame, registry: DataFrame, support: DataFrame) -> DataFrame:
    """Verdict per trigger row: kept, unknown_appliance or no_program_support.

    Registry and program support hold one row per appliance. Both joins are
    left equi-joins on appliance_id; adaptive execution broadcasts them when
    their measured size is small and shuffles them otherwise.
    """
    known = registry.select("appliance_id").distinct().withColumn("_known", F.lit(True))
    supp = support.where("supported").select("appliance_id", F.col("decided_at").alias("_decided_at"))
    joined = triggers.join(known, "appliance_id", "left").join(supp, "appliance_id", "left")
    supported_then = F.coalesce(
        epoch_to_micros(F.col("_decided_at")) <= F.unix_micros(F.col("timestamp")), F.lit(False)
    )
    verdict = (
        F.when(F.col("_known").isNull(), F.lit("unknown_appliance"))
        .when(F.col("request").isin(*PROGRAM_REQUESTS) & ~supported_then, F.lit("no_program_support"))
        .otherwise(F.lit("kept"))
    )
    return joined.select(*triggers.columns, verdict.alias("verdict"))


_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("appliance_id", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("_us", T.LongType()),
        T.StructField("_tie", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("throttled", T.BooleanType()),
        T.StructField("_seg", T.LongType()),
        T.StructField("_tc", T.LongType()),
        T.StructField("_carry", T.LongType()),
    ]
)
_GROUP = ["appliance_id", "request", "_seg", "_tc"]
_EXIT_SCHEMA = "appliance_id string, request string, _seg long, _tc long, _k long, _cand long, _exit long"
_CARRY_SCHEMA = "appliance_id string, request string, _seg long, _tc long, _carry long"


def _complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cuts sorted Arrow batches so that no group of ``keys`` is split.

    Only the unfinished last group of a batch is held back, so memory is one
    batch plus one group.
    """
    held = None
    for pdf in batches:
        if pdf.empty:
            continue
        if held is not None:
            pdf = pd.concat([held, pdf], ignore_index=True)
        tail = np.ones(len(pdf), dtype=bool)
        for k in keys:
            col = pdf[k].to_numpy()
            tail &= col == col[-1]
        # Rows are sorted by the keys, so the last group is a suffix.
        start = 0 if tail.all() else len(pdf) - int(np.argmin(tail[::-1]))
        held = pdf.iloc[start:].reset_index(drop=True)
        if start:
            yield pdf.iloc[:start].reset_index(drop=True)
    if held is not None and not held.empty:
        yield held


def _group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Boolean mask of the first row of each group in a key-sorted frame."""
    first = np.zeros(len(pdf), dtype=bool)
    first[0] = True
    for k in keys:
        col = pdf[k].to_numpy()
        first[1:] |= col[1:] != col[:-1]
    return first


def _chunk_exits(interval_us: int, chunk_us: int):
    """Per time chunk of a segment: for every row that can be the chunk's
    first kept request, the last request kept when folding from it.

    The first kept row of a chunk is the first row at least ``interval`` after
    the last kept row before the chunk, which lies before the chunk start; so
    it is one of the rows up to the first one at least ``interval`` into the
    chunk (a segment has no pause of ``interval`` or more). The orbits of all
    candidates of all groups in a frame advance together: times are laid out
    group after group with a gap wider than any jump, so one binary search
    over the frame never crosses into the next group.
    """
    span = chunk_us + interval_us + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _complete_groups(batches, _GROUP):
            first = _group_starts(pdf, _GROUP)
            gid = np.cumsum(first) - 1
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(pdf))
            tc = pdf["_tc"].to_numpy(dtype=np.int64)
            ts = pdf["_us"].to_numpy(dtype=np.int64)
            laid = gid * span + (ts - tc * chunk_us)
            # Candidates: rows up to the first one an interval into the chunk.
            limit = gid[starts] * span + interval_us
            cut = np.searchsorted(laid, limit, side="left")
            cand_end = np.minimum(ends, cut + 1)
            rank = np.arange(len(pdf)) - starts[gid]
            is_cand = np.arange(len(pdf)) < cand_end[gid]
            idx = np.flatnonzero(is_cand)
            pos = idx.copy()
            exits = np.empty(len(idx), dtype=np.int64)
            live = np.arange(len(idx))
            while live.size:
                nxt = np.searchsorted(laid, laid[pos] + interval_us, side="left")
                fin = nxt >= ends[gid[pos]]
                exits[live[fin]] = ts[pos[fin]]
                live, pos = live[~fin], nxt[~fin]
            out = pdf.iloc[idx][["appliance_id", "request", "_seg", "_tc"]].reset_index(drop=True)
            out["_k"] = rank[idx].astype(np.int64)
            out["_cand"] = ts[idx]
            out["_exit"] = exits
            yield out

    return run


def _chunk_carries(interval_us: int):
    """Walks each segment's chunks in order over the candidate table: the
    carry of a chunk is the last kept time before it (NULL for the first).

    Only chunks that continue a segment from an earlier chunk need the walk;
    the first chunk of a segment has no carry.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seg_key, last = None, None
        for pdf in _complete_groups(batches, ["appliance_id", "request", "_seg"]):
            first = _group_starts(pdf, _GROUP)
            new_seg = _group_starts(pdf, ["appliance_id", "request", "_seg"])
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(pdf))
            cand = pdf["_cand"].to_numpy(dtype=np.int64)
            exits = pdf["_exit"].to_numpy(dtype=np.int64)
            apps = pdf["appliance_id"].to_numpy()
            reqs = pdf["request"].to_numpy()
            segs = pdf["_seg"].to_numpy()
            carry = np.full(len(starts), -1, dtype=np.int64)
            has = np.zeros(len(starts), dtype=bool)
            for g, (a, b) in enumerate(zip(starts, ends)):
                key = (apps[a], reqs[a], segs[a])
                if new_seg[a] and key != seg_key:
                    seg_key, last = key, None
                if last is not None:
                    carry[g], has[g] = last, True
                j = 0 if last is None else int(np.searchsorted(cand[a:b], last + interval_us, side="left"))
                if j < b - a:
                    last = int(exits[a + j])
            out = pdf.iloc[starts][["appliance_id", "request", "_seg", "_tc"]].reset_index(drop=True)
            out["_carry"] = pd.array(np.where(has, carry, 0), dtype="Int64")
            out.loc[~has, "_carry"] = pd.NA
            yield out

    return run


def _fold_chunks(interval_us: int):
    """Keeps the requests of each sorted (segment, chunk) that the throttle
    lets pass, starting from the chunk's carry."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry_last = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(pdf["appliance_id"], pdf["request"], pdf["_seg"], pdf["_tc"]))
            ts = pdf["_us"].to_numpy(dtype=np.int64)
            entry = pdf["_carry"]
            keep = np.zeros(len(pdf), dtype=bool)
            start = 0
            n = len(pdf)
            while start < n:
                key = keys[start]
                end = start + 1
                while end < n and keys[end] == key:
                    end += 1
                seg_ts = ts[start:end]
                if key == carry_key:
                    last = carry_last
                else:
                    first = entry.iloc[start]
                    last = None if pd.isna(first) else int(first)
                j = 0 if last is None else int(np.searchsorted(seg_ts, last + interval_us, side="left"))
                while j < len(seg_ts):
                    keep[start + j] = True
                    last = int(seg_ts[j])
                    j = int(np.searchsorted(seg_ts, last + interval_us, side="left"))
                carry_key, carry_last = key, last
                start = end
            yield pdf[keep]

    return fold


def throttle(requests: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Kept requests of ``requests`` (appliance_id, request, timestamp, event,
    seq, throttled, and an optional ``_tie`` rank that orders rows of equal
    timestamp before the event text).

    Chunked, the fold of a segment runs in three passes so that one busy
    appliance spreads over as many tasks as its segment has time chunks:
    candidate exits per chunk (parallel), the carry into each chunk (a walk
    over the small candidate table), and the fold of each chunk from its carry
    (parallel).
    """
    if "_tie" not in requests.columns:
        requests = requests.withColumn("_tie", F.lit(1))
    rows = requests.select(
        "appliance_id", "request", "timestamp", "event", "seq", "throttled", F.col("_tie").cast("int").alias("_tie")
    )
    size = profile.scan_chunk_s if chunked else None
    rows = rows.withColumn("_chunk", time_chunk(F.col("timestamp"), size))
    keys, order = ["appliance_id", "request"], ["timestamp", "_tie", "event"]
    prev = event_scan(profile, keys=keys, order=order, chunked=chunked).apply(
        rows, ScanOps(prev={"_prev": F.struct(F.col("timestamp").alias("ts"))})
    )
    interval_us = int(round(profile.throttle_s * 1_000_000))
    gap = F.unix_micros("timestamp") - F.unix_micros("_prev.ts")
    seg_start = ~F.col("throttled") | F.col("_prev").isNull() | (gap >= F.lit(interval_us))
    segs = event_scan(profile, keys=keys, order=order, chunked=chunked).apply(
        prev, ScanOps(total={"_seg": seg_start.cast("int")})
    )
    staged = segs.select(
        "appliance_id",
        "request",
        F.unix_micros("timestamp").alias("_us"),
        "_tie",
        "event",
        "seq",
        "throttled",
        "_seg",
        F.col("_chunk").alias("_tc"),
    )
    sort_cols = [*_GROUP, "_us", "_tie", "event"]
    if chunked and size:
        chunk_us = int(size) * 1_000_000
        exits = (
            staged.select(*_GROUP, "_us", "_tie", "event")
            .repartition(*_GROUP)
            .sortWithinPartitions(*sort_cols)
            .mapInPandas(_chunk_exits(interval_us, chunk_us), _EXIT_SCHEMA)
        )
        carries = (
            exits.repartition("appliance_id", "request", "_seg")
            .sortWithinPartitions(*_GROUP, "_k")
            .mapInPandas(_chunk_carries(interval_us), _CARRY_SCHEMA)
        )
        staged = staged.join(carries, _GROUP, "left")
    else:
        staged = staged.withColumn("_carry", F.lit(None).cast("long"))
    ordered = staged.select(*[f.name for f in _FOLD_SCHEMA.fields]).repartition(*_GROUP).sortWithinPartitions(
        *sort_cols
    )
    kept = ordered.mapInPandas(_fold_chunks(interval_us), _FOLD_SCHEMA)
    return kept.select(
        "appliance_id",
        "request",
        F.timestamp_micros("_us").alias("timestamp"),
        "event",
        "seq",
        "throttled",
    )


def throttle_requests(gated: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    kept = throttle(gated.where(F.col("verdict") == "kept"), profile, chunked)
    return kept.select("appliance_id", "request", "timestamp", "event", "throttled")


def follow_up_plan(events: DataFrame, registry: DataFrame, support: DataFrame,
                   profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Initial requests at the first event time, then triggered requests,
    gated and throttled. Initial requests come first among equal times."""
    start = events.select(F.min("timestamp")).scalar()
    initial = (
        initial_requests(registry)
        .select("appliance_id", "request", "seq")
        .distinct()
        .select(
            "appliance_id",
            F.lit(None).cast("string").alias("event"),
            start.alias("timestamp"),
            "request",
            "seq",
            F.lit(False).alias("throttled"),
            F.lit(0).alias("_tie"),
        )
    )
    triggered = derive_triggers(events, profile).withColumn("_tie", F.lit(1))
    gated = gate_requests(initial.unionByName(triggered), registry, support).where(F.col("verdict") == "kept")
    kept = throttle(gated, profile, chunked)
    return kept.select("appliance_id", "request", "timestamp", "event", "seq")


def follow_up_answers(plan: DataFrame, responses: DataFrame, profile: Profile = DEFAULT_PROFILE, chunked: bool = True) -> DataFrame:
    """Each planned request with its answer: when it came, after how many seconds, and
    its outcome. All three are NULL for an unanswered request.

    An answer belongs to the last request of its appliance and type planned by then, and
    of several answers the first counts. Requests planned for the same moment share one.
    """
    kinds = F.create_map(*(F.lit(x) for name in REQUEST_TYPES for x in (REQUEST_KINDS[name], name)))
    answers = with_outcomes(responses.where(F.col("request").isin(*REQUEST_KINDS.values()))).select(
        "appliance_id", kinds[F.col("request")].alias("request"), epoch_to_micros(F.col("received_at")).alias("at"), "received_at", "response_id", "outcome")
    planned = plan.select("appliance_id", "request", F.unix_micros("timestamp").alias("at")).distinct().select(
        "*", F.lit(0).alias("tie"), F.col("at").alias("mark"))
    placed = with_latest(answers, planned, ["appliance_id", "request"], profile.scan_chunk_s if chunked else None)
    first = placed.where("mark is not null").groupBy("appliance_id", "request", F.timestamp_micros("mark").alias("timestamp")).agg(
        F.min(F.struct("received_at", "response_id", "at", "outcome")).alias("answer"))
    return plan.join(first, ["appliance_id", "request", "timestamp"], "left").select(
        "appliance_id", "request", "timestamp", "event",
        F.timestamp_micros("answer.at").alias("answered_at"),
        ((F.col("answer.at") - F.unix_micros("timestamp")) / 1e6).alias("wait_seconds"),
        "answer.outcome",
    )


def unregistered_triggers(triggers: DataFrame, registry: DataFrame) -> DataFrame:
    """Trigger rows whose appliance is in no feed's registry."""
    return triggers.join(registry.select("appliance_id"), "appliance_id", "left_anti")


def unregistered_appliances(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Appliances that send events but are missing from every registry."""
    seen = events.where(F.col("appliance_id") != "").groupBy("appliance_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    return seen.join(registry.select("appliance_id"), "appliance_id", "left_anti")
