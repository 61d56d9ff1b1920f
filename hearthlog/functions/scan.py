"""Ordered scans per key that stay parallel when one key is very busy.

Forward fills, "previous row" lookups and running sums over an appliance's
history depend on every earlier row of that appliance. A plain window
partitioned by appliance puts one appliance's whole history into one task, so
a single busy device (a third of the rows, say) would stall the job.

``OrderedScan`` splits each key's history into time chunks. The window runs
per (key, chunk), which spreads a busy key over as many tasks as it has
chunks. Each chunk then gets a carry from the chunks before it, computed from a
one-row-per-chunk summary: the last non-null value, the last row, or the sum.
The summary is small (keys x chunks), so its window per key is cheap. Each
round hash-partitions its rows by (key, chunk) once; the windows and the
summary both read that one exchange, which Spark reuses, so a chain of rounds
costs one shuffle of the rows per round and no recomputation. The carry is
joined back with plain equality on (key, chunk): only the small summary side
moves (or is broadcast, when adaptive execution measures it small).

Spark sizes its partitions by compressed bytes, and sorted event rows can take a hundred
times as much memory. Scans of large tables are therefore given a number of partitions
that follows from the number of rows (see ``parts_for``).

Keys must be non-null (callers substitute a surrogate for a nullable key).

With ``chunk_col=None`` the same operations run as plain windows per key; the
tests use that form as the reference for the chunked one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Most rows that one task gets of a large table, on average.
ROWS_PER_PART = 100_000


def parts_for(rows: DataFrame) -> int | None:
    """Number of partitions that keeps the tasks over ``rows`` small, however many rows
    there are; None where one task could hold them all, which leaves it to Spark."""
    n = rows.count()
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_PART)) if n > ROWS_PER_PART else None


def dealt(rows: DataFrame, parts: int | None, *columns: str) -> DataFrame:
    """``rows`` partitioned by ``columns``, into ``parts`` if given."""
    return rows.repartition(parts, *columns) if parts else rows.repartition(*columns)


@dataclass
class ScanOps:
    """Operations of one scan round. Each maps an output column to an input.

    fill:        last non-null value up to and including the row
    fill_before: last non-null value over the rows strictly before the row
    prev:        value of the row just before (NULL on a key's first row)
    total:       running sum up to and including the row, NULL while every
                 summed value is NULL (SQL SUM semantics)
    peak_before: greatest value over the rows strictly before the row
    following:   value of the row just after (NULL on a key's last row)
    """

    fill: dict[str, Column] = field(default_factory=dict)
    fill_before: dict[str, Column] = field(default_factory=dict)
    prev: dict[str, Column] = field(default_factory=dict)
    total: dict[str, Column] = field(default_factory=dict)
    peak_before: dict[str, Column] = field(default_factory=dict)
    following: dict[str, Column] = field(default_factory=dict)


class OrderedScan:
    """Ordered scan over ``keys`` in ``order``, split by ``chunk_col``.

    ``chunk_col`` must be non-decreasing along ``order`` within a key, such as
    a time bucket of the leading timestamp. ``peer_order`` (optional) names the
    leading order columns whose equal values form peers for ``total``: peers
    get the same running sum, as in a SQL RANGE frame. ``parts`` (optional) is the number
    of partitions that a round deals its rows into.
    """

    def __init__(
        self,
        keys: list[str],
        order: list[str],
        chunk_col: str | None,
        peer_order: list[str] | None = None,
        parts: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.chunk_col = chunk_col
        self.peer_order = list(peer_order) if peer_order else None
        self.parts = parts

    # Windows ---------------------------------------------------------------
    def _part(self) -> list[str]:
        return self.keys + ([self.chunk_col] if self.chunk_col else [])

    def _w(self) -> Window:
        return Window.partitionBy(*self._part()).orderBy(*self.order)

    def _w_upto(self) -> Window:
        return self._w().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _w_before(self) -> Window:
        return self._w().rowsBetween(Window.unboundedPreceding, -1)

    def _w_total(self) -> Window:
        if self.peer_order:
            return (
                Window.partitionBy(*self._part())
                .orderBy(*self.peer_order)
                .rangeBetween(Window.unboundedPreceding, Window.currentRow)
            )
        return self._w_upto()

    # Round -----------------------------------------------------------------
    def apply(self, df: DataFrame, ops: ScanOps) -> DataFrame:
        """Add the output columns of ``ops`` to ``df``."""
        staged: dict[str, str] = {}
        inputs = []
        for group in (ops.fill, ops.fill_before, ops.prev, ops.total, ops.peak_before, ops.following):
            for out, col in group.items():
                name = f"__in_{out}"
                staged[out] = name
                inputs.append(col.alias(name))
        base = df.select("*", *inputs)
        if self.chunk_col:
            # One shuffle per round, read by both the windows and the chunk
            # summary. Spark reuses the exchange, so the rows of earlier rounds
            # are computed once instead of once per consumer.
            base = dealt(base, self.parts, *self._part())

        local = []
        first = F.lag(F.lit(True)).over(self._w()).isNull()
        for out in ops.fill:
            local.append(F.last(staged[out], ignorenulls=True).over(self._w_upto()).alias(f"__loc_{out}"))
        for out in ops.fill_before:
            local.append(F.last(staged[out], ignorenulls=True).over(self._w_before()).alias(f"__loc_{out}"))
        for out in ops.prev:
            local.append(F.lag(staged[out]).over(self._w()).alias(f"__loc_{out}"))
        for out in ops.total:
            local.append(F.sum(staged[out]).over(self._w_total()).alias(f"__loc_{out}"))
        for out in ops.peak_before:
            local.append(F.max(staged[out]).over(self._w_before()).alias(f"__loc_{out}"))
        for out in ops.following:
            local.append(F.lead(staged[out]).over(self._w()).alias(f"__loc_{out}"))
        if ops.prev:
            local.append(first.alias("__first"))
        if ops.following:
            local.append(F.lead(F.lit(True)).over(self._w()).isNull().alias("__last"))
        with_local = base.select("*", *local)

        if not self.chunk_col:
            groups = (ops.fill, ops.fill_before, ops.prev, ops.total, ops.peak_before, ops.following)
            outs = [F.col(f"__loc_{o}").alias(o) for g in groups for o in g]
            return with_local.select(*df.columns, *outs)

        order_struct = F.struct(*[F.col(c) for c in self.order])
        aggs = []
        for out in list(ops.fill) + list(ops.fill_before):
            src = F.col(staged[out])
            aggs.append(F.max_by(src, F.when(src.isNotNull(), order_struct)).alias(f"__sum_{out}"))
        if ops.prev:
            last_row = F.struct(*[F.col(staged[o]).alias(o) for o in ops.prev])
            aggs.append(F.max_by(last_row, order_struct).alias("__sum_prev"))
        for out in ops.total:
            aggs.append(F.sum(staged[out]).alias(f"__sum_{out}"))
        for out in ops.peak_before:
            aggs.append(F.max(staged[out]).alias(f"__sum_{out}"))
        if ops.following:
            first_row = F.struct(*[F.col(staged[o]).alias(o) for o in ops.following])
            aggs.append(F.min_by(first_row, order_struct).alias("__sum_following"))
        # The rows are already partitioned by (key, chunk), so the aggregation
        # needs no shuffle of its own.
        summary = base.groupBy(*self._part()).agg(*aggs)

        w_chunks = Window.partitionBy(*self.keys).orderBy(self.chunk_col)
        w_earlier = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
        carries = []
        for out in list(ops.fill) + list(ops.fill_before):
            carries.append(F.last(f"__sum_{out}", ignorenulls=True).over(w_earlier).alias(f"__car_{out}"))
        if ops.prev:
            carries.append(F.lag("__sum_prev").over(w_chunks).alias("__car_prev"))
        for out in ops.total:
            carries.append(F.sum(f"__sum_{out}").over(w_earlier).alias(f"__car_{out}"))
        for out in ops.peak_before:
            carries.append(F.max(f"__sum_{out}").over(w_earlier).alias(f"__car_{out}"))
        if ops.following:
            carries.append(F.lead("__sum_following").over(w_chunks).alias("__car_following"))
        carry = summary.select(*self._part(), *carries)
        # A hash join keeps the rows in order, so a chain of rounds sorts them once. Its
        # hashed side has one row per chunk.
        joined = with_local.join(carry.hint("shuffle_hash"), self._part(), "left")

        outs = []
        for out in list(ops.fill) + list(ops.fill_before):
            outs.append(F.coalesce(F.col(f"__loc_{out}"), F.col(f"__car_{out}")).alias(out))
        for out in ops.prev:
            outs.append(
                F.when(F.col("__first"), F.col("__car_prev")[out]).otherwise(F.col(f"__loc_{out}")).alias(out)
            )
        for out in ops.total:
            loc, car = F.col(f"__loc_{out}"), F.col(f"__car_{out}")
            outs.append(
                F.when(loc.isNull() & car.isNull(), F.lit(None))
                .otherwise(F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0)))
                .cast("long")
                .alias(out)
            )
        for out in ops.peak_before:
            outs.append(F.greatest(F.col(f"__loc_{out}"), F.col(f"__car_{out}")).alias(out))
        for out in ops.following:
            outs.append(
                F.when(F.col("__last"), F.col("__car_following")[out]).otherwise(F.col(f"__loc_{out}")).alias(out)
            )
        return joined.select(*df.columns, *outs)


def with_latest(rows: DataFrame, marks: DataFrame, keys: list[str], chunk_seconds: int | None) -> DataFrame:
    """Each row with ``mark``: that of the last of ``marks`` at or before its time.

    Both tables have ``keys`` and ``at``, the time in microseconds. ``marks`` also has
    ``tie``, which orders marks of equal time, and the value ``mark``. One ordered scan
    reads both tables, so there is no range join, and a busy key is spread over its
    time chunks.
    """
    both = rows.withColumn("_kind", F.lit(1)).unionByName(marks.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    both = both.withColumn("_span", bucket(F.col("at"), chunk_seconds and chunk_seconds * 1_000_000))
    scan = OrderedScan(keys, ["at", "_kind", "tie"], "_span" if chunk_seconds else None)
    filled = scan.apply(both, ScanOps(fill={"_latest": F.col("mark")}))
    return filled.where(F.col("_kind") == 1).select(*rows.columns, F.col("_latest").alias("mark"))


def bucket(value: Column, width: float | None) -> Column:
    """Chunk number of a numeric column: whole multiples of ``width``."""
    if not width:
        return F.lit(0).cast("long")
    return F.floor(value / F.lit(width)).cast("long")


def time_chunk(ts: Column, chunk_seconds: int | None) -> Column:
    """Chunk number of a TIMESTAMP: whole multiples of ``chunk_seconds``."""
    if not chunk_seconds:
        return F.lit(0).cast("long")
    return F.floor(F.unix_micros(ts) / F.lit(int(chunk_seconds) * 1_000_000)).cast("long")


def event_scan(profile, keys: list[str] | None = None, order: list[str] | None = None,
               chunked: bool = True, peer_order: list[str] | None = None, parts: int | None = None) -> OrderedScan:
    """Scan over the event table: per appliance, in (timestamp, event) order."""
    use_chunks = chunked and bool(profile.scan_chunk_s)
    return OrderedScan(
        keys or ["appliance_id"],
        order or ["timestamp", "event"],
        "_chunk" if use_chunks else None,
        peer_order,
        parts,
    )
