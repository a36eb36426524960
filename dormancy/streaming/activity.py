"""Structured Streaming jobs over the login log.

The log is read as a file stream.  No watermark is set, on purpose: logins
may arrive days late and must still count, and the state is one row per
service name (or per warned entity), which is bounded by the registry, not
by the log.  Each micro-batch writes the result as a new table version and
then appends a commit row; readers take the newest committed version.  A
batch replayed after a failure rewrites its own version, and the checkpoint
makes a restarted query resume where it stopped, so rows are neither lost
nor counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormancy.functions import ts_lit
from dormancy.operators.activity import name_key
from dormancy.policy import Policy
from dormancy.sources.store import VersionedTable
from dormancy.sources.tables import LOGIN_LOG


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for file sources that need a pattern.

    The file stream source reads folders or globs; the last character of the
    name is turned into a one-character class.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def login_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The login log under ``source`` (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(LOGIN_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run_to_end(agg: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_version(batch, batch_id, f"micro-batch {batch_id}")

    q = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


LAST_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("name_key", T.StringType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("logins", T.LongType()),
    ]
)


def last_activity_query(stream: DataFrame, p: Policy) -> DataFrame:
    """Running last login and count per service name, counting stamps before ``as_of``."""
    rows = stream.where(F.col("spentityid").isNotNull() & (F.col("loginstamp") < ts_lit(p.as_of)))
    return rows.groupBy(name_key("spentityid", p.ignore_case).alias("name_key")).agg(
        F.max("loginstamp").alias("last_seen"), F.count(F.lit(1)).alias("logins")
    )


def stream_last_activity(
    spark: SparkSession, source: str, root: str, p: Policy, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all logins available under ``source`` and return the stored result.

    Calling it again with the same ``root`` resumes from the checkpoint and
    only reads files that arrived since.
    """
    table = VersionedTable(spark, f"{root}/table")
    agg = last_activity_query(login_stream(spark, source, max_files_per_trigger), p)
    _run_to_end(agg, table, f"{root}/checkpoint")
    return table.read_latest(LAST_ACTIVITY_SCHEMA)


LOGIN_SINCE_SCHEMA = T.StructType(
    [T.StructField("entity_id", T.LongType()), T.StructField("last_login", T.TimestampNTZType())]
)


def pending_watch_batch(
    batch: DataFrame, watch: DataFrame, p: Policy, since: datetime | None = None
) -> DataFrame:
    """Latest login since the notice date per watched entity, within one micro-batch.

    Logins before ``since`` (the earliest notice date) are dropped first; the
    batch is then reduced per service name and login day (a partial
    aggregate, so a hot service is collapsed inside each task), and only that
    reduced frame meets the watched entities.
    """
    rows = batch.where(F.col("spentityid").isNotNull() & (F.col("loginstamp") < ts_lit(p.as_of)))
    if since is not None:
        rows = rows.where(F.col("loginstamp") >= ts_lit(since))
    daily = rows.groupBy(
        name_key("spentityid", p.ignore_case).alias("name_key"), F.to_date("loginstamp").alias("login_date")
    ).agg(F.max("loginstamp").alias("last_seen"))
    hits = daily.join(watch, "name_key", "inner").where(F.col("login_date") >= F.col("notice_date"))
    return hits.groupBy("entity_id").agg(F.max("last_seen").alias("last_login"))


def stream_pending_logins(
    spark: SparkSession,
    source: str,
    root: str,
    pending: DataFrame,
    connections: DataFrame,
    p: Policy,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch the login stream for pending entities that log in before their deadline.

    ``pending`` holds ``entity_id, deadline`` of the pending ledger entries.
    Every micro-batch is merged into a versioned result table (later login
    wins), written as version ``batch_id`` from the newest version before it,
    so a replayed batch rewrites the same version.  Returns one row per
    pending entity: deadline, notice date, latest login since the notice (or
    NULL) and whether there is one.
    """
    table = VersionedTable(spark, f"{root}/table")
    heads = connections.select(F.col("id").alias("entity_id"), name_key("name", p.ignore_case).alias("name_key"))
    base = pending.select("entity_id", "deadline", F.date_sub("deadline", p.notice_days).alias("notice_date"))
    watch = base.join(heads, "entity_id", "inner").select("entity_id", "name_key", "notice_date")
    watch_path = f"{root}/watch"
    watch.write.mode("overwrite").parquet(watch_path)
    earliest = spark.read.parquet(watch_path).agg(F.min("notice_date").alias("d")).collect()[0]["d"]
    since = None if earliest is None else datetime.combine(earliest, datetime.min.time())

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = pending_watch_batch(batch, batch.sparkSession.read.parquet(watch_path), p, since)
        before = table.latest_version(below=batch_id)
        if before is not None:
            old = table.read_version(before, LOGIN_SINCE_SCHEMA)
            merged = (
                old.withColumnRenamed("last_login", "__old")
                .join(fresh, "entity_id", "full_outer")
                .select("entity_id", F.greatest("__old", "last_login").alias("last_login"))
            )
        else:
            merged = fresh
        table.write_version(merged, batch_id, f"micro-batch {batch_id}")

    q = (
        login_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = table.read_latest(LOGIN_SINCE_SCHEMA)
    out = base.join(latest, "entity_id", "left")
    return out.select(
        "entity_id", "deadline", "notice_date", "last_login", F.col("last_login").isNotNull().alias("logged_in")
    )
