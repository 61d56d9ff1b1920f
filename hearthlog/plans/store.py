"""Storage: the JSON-lines archive, the event table and its loads.

The event table is Parquet partitioned by UTC ``day`` and by ``batch``, the
load or micro-batch that wrote it. A key (appliance_id, event, timestamp) is
stored once: new rows are anti-joined against the keys that earlier batches stored
for the same days (only those days' partitions are read), and
each batch replaces only its own partitions. Re-running a load or replaying a
micro-batch therefore writes the same rows again instead of adding copies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlog.functions import json as J
from hearthlog.functions.scan import dealt, parts_for
from hearthlog.functions.time import utc_day
from hearthlog.operators import activity
from hearthlog.operators.dedupe import KEY, dedupe_event_table
from hearthlog.operators.flatten import with_entries
from hearthlog.profile import DEFAULT_PROFILE, Profile
from hearthlog.functions.time import epoch_to_timestamp

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("appliance_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data_json", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
# The stored layout adds the partition columns: UTC day and load batch.
STORED_SCHEMA = T.StructType(
    [*EVENT_SCHEMA.fields, T.StructField("day", T.StringType()), T.StructField("batch", T.LongType())]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


# Archive ----------------------------------------------------------------------
def archive_line(appliance_id: Column, event: Column, timestamp: Column, data_v: Column, error_v: Column) -> Column:
    """An envelope as one archive line: ``appliance_id`` always present (null
    allowed), ``data`` and ``error`` only when they are non-empty objects."""
    head = F.to_json(
        F.struct(appliance_id.alias("appliance_id"), event.alias("event"), timestamp.alias("timestamp")),
        {"ignoreNullFields": "false"},
    )
    body = F.left(head, F.length(head) - 1)
    data_txt = J.nonempty_object_text(data_v)
    error_txt = J.nonempty_object_text(error_v)
    return F.concat(
        body,
        F.coalesce(F.concat(F.lit(',"data":'), data_txt), F.lit("")),
        F.coalesce(F.concat(F.lit(',"error":'), error_txt), F.lit("")),
        F.lit("}"),
    )


def archive_lines_of(envelopes: DataFrame) -> DataFrame:
    """(day, line) for every envelope; day is the UTC date of its timestamp."""
    return envelopes.select(
        F.date_format(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400.0).cast("int")), "yyyy-MM-dd").alias(
            "day"
        ),
        archive_line(F.col("appliance_id"), F.col("event"), F.col("timestamp"), F.col("data_v"), F.col("error_v")).alias(
            "line"
        ),
    )


def write_event_archive(envelopes: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Writes the envelopes as text files under ``root/batch=<id>/day=<date>``.

    A batch owns its folder and overwrites it, so writing a replayed batch
    again leaves one copy of its lines.
    """
    lines = archive_lines_of(envelopes)
    lines.write.mode("overwrite").partitionBy("day").text(os.path.join(root, f"batch={batch_id}"))
    return lines


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Archive text files back as (line_id, file_name, line_no, line).

    Position within a file comes from the block offset and the read order
    inside each block, taken before any shuffle.
    """
    raw = spark.read.text(root, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("file_name").orderBy("_block", "_pos")
    numbered = raw.select("file_name", "line", F.row_number().over(w).cast("long").alias("line_no"), "_pos")
    return numbered.select(F.col("_pos").alias("line_id"), "file_name", "line_no", "line")


# Event table -------------------------------------------------------------------
def event_rows_from_envelopes(envelopes: DataFrame, arrival: list, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Accepted envelopes as event rows with their arrival-order columns."""
    flat = with_entries(envelopes, profile).where(F.col("entries").isNotNull())
    return flat.select(
        F.coalesce(F.col("appliance_id"), F.lit("")).alias("appliance_id"),
        "event",
        epoch_to_timestamp(F.col("timestamp")).alias("timestamp"),
        J.entries_to_text_map(F.col("entries")).alias("data"),
        J.entries_to_json(F.col("entries")).alias("data_json"),
        *[c.alias(f"_arr{i}") for i, c in enumerate(arrival)],
    )


def first_arrivals(rows: DataFrame, n_arrival: int, parts: int | None = None) -> DataFrame:
    """One event row per key: the first in arrival order. ``parts`` is the number of
    partitions to work in, for large tables."""
    return dedupe_event_table(rows, [f"_arr{i}" for i in range(n_arrival)], parts).select(*EVENT_COLUMNS)


def by_day(rows: DataFrame, batch: int) -> DataFrame:
    """Event rows with the partition columns of the stored table, dealt out by day in even
    parts: the writer sorts all rows of a task by day, payloads included."""
    dated = rows.select(*EVENT_COLUMNS).withColumn("day", F.date_format(utc_day(F.col("timestamp")), "yyyy-MM-dd"))
    return dated.withColumn("batch", F.lit(batch).cast("long")).hint("rebalance", "day")


class EventTable:
    """The stored event table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _scan(self) -> DataFrame:
        """All stored rows with their partition columns. The schema is given,
        so a table emptied by a clean load reads as empty instead of failing
        schema inference."""
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", self.path).parquet(self.path)

    def read(self, before_batch: int | None = None, with_batch: bool = False, from_day: str | None = None) -> DataFrame:
        """The stored events, of earlier batches only or from a day (yyyy-mm-dd) on."""
        if not self.exists():
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        df = self._scan()
        if from_day is not None:
            df = df.where(F.col("day") >= from_day)
        if before_batch is not None:
            df = df.where(F.col("batch") < F.lit(before_batch))
        return df.select(*EVENT_COLUMNS, "batch") if with_batch else df.select(*EVENT_COLUMNS)

    def replace_all(self, rows: DataFrame, batch: int = 0) -> None:
        """Replaces the whole table (a clean load, or the first copy)."""
        by_day(rows, batch).write.mode("overwrite").partitionBy("day", "batch").parquet(self.path)

    def new_rows(self, candidates: DataFrame, batch: int) -> DataFrame:
        """Candidates (one per key) whose key is not stored by an earlier batch.

        Spark does not prune the right side of an anti-join by itself. The
        candidates' days are few, so they are collected first and filter the
        partitions of the stored table.
        """
        if not self.exists():
            return candidates.select(*EVENT_COLUMNS)
        day = F.date_format(utc_day(F.col("timestamp")), "yyyy-MM-dd")
        cand = candidates.select(*EVENT_COLUMNS).withColumn("day", day).checkpoint(eager=True)
        days = [r.day for r in cand.where("day is not null").select("day").distinct().collect()]
        stored = self._scan().where((F.col("batch") < F.lit(batch)) & F.col("day").isin(days)).select(*KEY, "day")
        # A join may sort the candidates, payloads included.
        parts = parts_for(cand)
        cand = dealt(cand, parts, "day", *KEY) if parts else cand
        return cand.join(stored, ["day", *KEY], "left_anti").drop("day")

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Writes (replacing) this batch's partitions only."""
        (
            by_day(rows, batch)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch")
            .parquet(self.path)
        )

    def next_batch(self) -> int:
        if not self.exists():
            return 0
        fs, pattern = _fs(self.spark, os.path.join(self.path, "day=*", "batch=*"))
        return 1 + max((int(found.getPath().getName()[6:]) for found in fs.globStatus(pattern)), default=-1)


# Rejects --------------------------------------------------------------------------
def write_rejects(rejects: DataFrame, root: str, batch_id: int) -> str:
    """Quarantines rejected units under ``root/batch=<id>`` (replay-safe)."""
    path = os.path.join(root, f"batch={batch_id}")
    rejects.write.mode("overwrite").parquet(path)
    return path


# Session snapshots -------------------------------------------------------------------
class SnapshotTable:
    """A table published as whole snapshots under ``root/v=<version>``.

    A snapshot counts once Spark has committed it (its ``_SUCCESS`` marker
    exists); readers take the newest committed version, so they keep seeing
    the previous snapshot until a new one is complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made: set[int] = set()

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version}")

    def versions(self) -> list[int]:
        fs, jpath = _fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        out = []
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Writes ``df`` as a new version (or replaces the given version)."""
        if version is None:
            current = self.current_version()
            version = 0 if current is None else current + 1
        df.write.mode("overwrite").parquet(self._path(version))
        self._made.add(version)
        return version

    def forget_before(self, version: int) -> None:
        """Removes the snapshots older than the last one before ``version``, of those
        that this object wrote itself."""
        last = max((v for v in self.versions() if v < version), default=version)
        for old in sorted(v for v in self._made if v < last):
            fs, path = _fs(self.spark, self._path(old))
            fs.delete(path, True)
            self._made.discard(old)

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(os.path.join(self.root, f"v={version}"))

    def read_before(self, version: int) -> DataFrame | None:
        """The newest committed snapshot older than ``version``, if any."""
        older = [v for v in self.versions() if v < version]
        if not older:
            return None
        return self.spark.read.parquet(os.path.join(self.root, f"v={older[-1]}"))


class PartTable(SnapshotTable):
    """A table in named parts, of which an update replaces some and leaves the others
    where they are.

    An update writes its parts under ``root/v=<version>/part=<name>``, and readers take
    the newest version of each part. Every part has one row without content, so a part
    that an update empties is still seen to be replaced.
    """

    def _parts(self, version: int) -> list[str]:
        fs, path = _fs(self.spark, self._path(version))
        names = [found.getPath().getName() for found in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(name[5:] for name in names if name.startswith("part="))

    def newest(self, before: int | None = None) -> dict[str, int]:
        """The version that holds each part, among those before a given one."""
        return {part: version for version in self.versions() if before is None or version < before for part in self._parts(version)}

    def read_parts(self, parts: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The rows of some parts or of all; None if no version holds any of them."""
        held = self.newest(before)
        paths = [os.path.join(self._path(version), f"part={part}") for part, version in held.items() if parts is None or part in parts]
        return self.spark.read.parquet(*paths).where("_content").drop("_content") if paths else None

    def read(self) -> DataFrame:
        rows = self.read_parts()
        if rows is None:
            raise FileNotFoundError(f"no committed part under {self.root}")
        return rows

    def replace(self, rows: DataFrame, parts: list[str], version: int) -> None:
        """Replaces ``parts`` by ``rows``, whose column ``part`` names one of them."""
        if not parts and self.versions():
            return
        markers = self.spark.createDataFrame([(part, False) for part in parts or ["none"]], "part string, _content boolean")
        marked = rows.withColumn("_content", F.lit(True)).unionByName(markers, allowMissingColumns=True)
        marked.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(self._path(version))
        self._made.add(version)

    def forget_before(self, version: int) -> None:
        """Removes the parts that a version before ``version`` has replaced, of those
        that this object wrote itself."""
        held = self.newest(version)
        for old in sorted(v for v in self._made if v < version):
            parts = self._parts(old)
            replaced = [part for part in parts if held.get(part) != old]
            whole = len(replaced) == len(parts)
            for path in [self._path(old)] if whole else [os.path.join(self._path(old), f"part={part}") for part in replaced]:
                fs, found = _fs(self.spark, path)
                fs.delete(found, True)
            if whole:
                self._made.discard(old)


HASH_PARTS = 16


def hash_part(key: str) -> Column:
    return F.lpad(F.pmod(F.xxhash64(key), F.lit(HASH_PARTS)).cast("string"), 2, "0")


class SessionTable(PartTable):
    """The stored sessions, in parts by a hash of the appliance."""

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Writes ``df`` as the content of all parts."""
        return self.update(df, [f"{n:02d}" for n in range(HASH_PARTS)], version)

    def update(self, rows: DataFrame, parts: list[str], version: int | None = None) -> int:
        if version is None:
            version = max(self.versions(), default=-1) + 1
        self.replace(rows.withColumn("part", hash_part("appliance_id")), parts, version)
        return version


SESSION_COLUMNS = ["appliance_id", "session_id", "trigger_time", "start_time", "end_time", "program"]


def session_table_rows(events: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Session summary with its details as one JSON object per session."""
    return activity.session_table(events, profile).select(*SESSION_COLUMNS, "session_details")


def refresh_sessions(events: DataFrame, sessions: SnapshotTable, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Recomputes the stored session table from the whole event table and
    publishes it as a new snapshot; returns the published rows."""
    sessions.publish(session_table_rows(events, profile))
    return sessions.read()


def refresh_touched_sessions(events: DataFrame, touched: DataFrame, sessions: SessionTable,
                             profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Replaces the sessions of the ``touched`` appliances, recomputed over
    their whole history. Only the parts that hold them are written again.

    Sessions depend on every earlier row of an appliance, so refreshing by
    appliance is exact where refreshing by date would not be.
    """
    ids = touched.select("appliance_id").distinct()
    parts = [r.part for r in ids.select(hash_part("appliance_id").alias("part")).distinct().collect()]
    if parts:
        recomputed = session_table_rows(events.join(ids, "appliance_id", "left_semi"), profile)
        kept = sessions.read_parts(parts).join(ids, "appliance_id", "left_anti")
        sessions.update(kept.unionByName(recomputed), parts)
    return sessions.read()


# Relational sink ---------------------------------------------------------------------
JDBC_COLUMNS = ["appliance_id", "event", "timestamp", "data_json"]


def export_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Inserts the rows whose key the database table does not hold yet.

    The stored keys are read back over JDBC and anti-joined, so a key is
    never inserted twice and stored rows are left as they are. Returns the
    rows delivered.
    """
    props = dict(properties or {})
    spark = rows.sparkSession
    stored = spark.read.jdbc(url, table, properties=props).select(*KEY)
    delivered = rows.select(*JDBC_COLUMNS).join(stored, KEY, "left_anti")
    # Pin the delivered rows in the shared checkpoint folder before inserting:
    # evaluated again after the insert, the anti-join would find nothing new.
    pinned = delivered.checkpoint(eager=True)
    pinned.write.jdbc(url, table, mode="append", properties=props)
    return pinned
