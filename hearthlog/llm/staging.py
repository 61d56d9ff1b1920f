"""Intermediate tables that outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthlog.tables import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once, in the folder that the cluster shares, and read it
    from there. Later steps then neither repeat the work nor lose it with an
    executor, and Spark plans them with the table's true size."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
