"""Loading the input tables, and a shared work folder for written tables.

Every job takes the folder that holds the tables as an argument; nothing here
names a particular data set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_LINES = "archive_lines"
STREAM_FRAMES = "stream_frames"
API_RESPONSES = "api_responses"
APPLIANCE_LISTINGS = "appliance_listings"
EVENT_STORE = "event_store"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and stream state.

    The cluster names it in ``spark.checkpoint.dir``. On a local master with no
    such setting a fresh folder is made and registered, as tests do; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="hearthlog-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def pinned(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from the shared checkpoint folder. Later steps
    neither repeat its work nor plan it again, and don't lose it with an executor."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
