"""A dated registry history built from daily dumps of a registry that keeps only the present."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormancy.functions import date_lit
from dormancy.sources.store import VersionedTable

VALUES = ["entity_id", "revision_nr", "name", "created_at"]
VERSION_COLUMNS = [*VALUES, "first_day", "last_day"]
HISTORY = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("revision_nr", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
    ]
)


def merge_versions(versions: DataFrame) -> DataFrame:
    """Versions with equal values joined where their days touch or overlap.

    A version is an entity's values and the unbroken run of days, ``first_day`` to
    ``last_day``, on which it had them.  NULL values equal each other.
    """
    before = Window.partitionBy(*VALUES).orderBy("first_day", "last_day")
    reached = F.max("last_day").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("first_day") > F.date_add(reached, 1), 1).otherwise(0)
    numbered = versions.select(*VERSION_COLUMNS, new.alias("__new")).withColumn("__run", F.sum("__new").over(before))
    merged = numbered.groupBy(*VALUES, "__run").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return merged.select(VERSION_COLUMNS)


def dumped_versions(dumps: DataFrame) -> DataFrame:
    """Versions from any number of dumps: rows with ``day`` and the registry's values on it."""
    return merge_versions(dumps.select(*VALUES, F.col("day").alias("first_day"), F.col("day").alias("last_day")))


def extend_history(table: VersionedTable, dump: DataFrame, day: date) -> DataFrame:
    """The stored history with one more day's dump, stored as a new version of ``table``.

    A day that was added before changes nothing.  A missed day ends all versions
    that stand before it.
    """
    label = day.isoformat()
    if not table.has_label(label):
        added = dumped_versions(dump.select(*VALUES, date_lit(day).alias("day")))
        merged = merge_versions(table.read_latest(HISTORY).unionByName(added))
        table.write_version(merged, (table.latest_version() or 0) + 1, label)
    return table.read_latest(HISTORY)
