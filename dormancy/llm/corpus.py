"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.sources.store import new_store_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a frame below the session's checkpoint folder and read it back.

    This cuts the lineage at a table that every executor can read, so later
    steps survive lost executors without repeating the work before it.
    """
    path = new_store_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, column: str, label: str) -> DataFrame:
    """The rows of a frame with a number of their own in ``column``.

    They are stored with it, so a row has the same number each time it is read.
    """
    return keep(df.withColumn(column, F.monotonically_increasing_id()), label)
