"""Ingest jobs: land the raw login log and registry with declared schemas.

The login log is stored partitioned by login day.  Rows are range-partitioned
on the stamp before writing, so each write task covers a contiguous span of
time: it writes into one or two day folders, files are sized evenly, and the
row groups are sorted by stamp, which makes later time filters prune well.
A busy service or day does not make one task large, as hashing on the day
would; the service and user columns break ties between equal stamps, so even
one stamp shared by many rows is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormancy.operators.registry import registry_health
from dormancy.sources.tables import LOGIN_LOG, read_declared, scan_table, table_path


def split_login_log(logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable logins (stamp and service name present) with their day, and the rest."""
    usable = F.col("loginstamp").isNotNull() & F.col("spentityid").isNotNull()
    good = logins.where(usable).withColumn("login_date", F.to_date("loginstamp"))
    bad = logins.where(~usable)
    return good, bad


def ingest_login_log(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Read the raw log at ``source`` with its declared schema and land it by day.

    Returns the landed table read back from ``target``.  Repeated, late and
    future rows are kept as they are; values are not trimmed or folded.
    """
    raw = read_declared(spark, source, LOGIN_LOG)
    good, bad = split_login_log(raw)
    (
        good.repartitionByRange("loginstamp", "spentityid", "userid")
        .sortWithinPartitions("login_date", "loginstamp")
        .write.mode("overwrite")
        .partitionBy("login_date")
        .parquet(target)
    )
    bad.write.mode("overwrite").parquet(quarantine)
    landed_schema = T.StructType(LOGIN_LOG.fields + [T.StructField("login_date", T.DateType())])
    return spark.read.schema(landed_schema).parquet(target)


def ingest_registry(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Store a snapshot of the three registry tables below ``folder``, with the health of each entity.

    Returns the stored health; the tables can be read with ``scan_table``.
    """
    names = ("connections", "connection_revisions", "entity_metadata")
    for name in names:
        scan_table(spark, root, name).write.parquet(table_path(folder, name))
    registry_health(*[scan_table(spark, folder, name) for name in names]).write.parquet(table_path(folder, "health"))
    return spark.read.parquet(table_path(folder, "health"))
