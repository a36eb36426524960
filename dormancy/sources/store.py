"""Where runs keep their state: snapshots of ledgers, outboxes and audit tables.

Layout under a store root (a folder on shared storage)::

    <table>/run_date=<d>/attempt=<id>/   data of one table written by one attempt
    commits/                             one row per committed attempt

A table may have sub-folders below the attempt (``audit/.../stage=<s>``).
The layout is that of a table partitioned by ``run_date`` and ``attempt``,
so a job covering many days can write each table in one partitioned write.

An attempt writes all its tables first; a single append to ``commits`` then
makes them visible together.  An attempt that stops before its commit row is
written is never read: readers resolve every table through ``commits``.
Nothing is deleted; a rerun writes a fresh attempt.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
    ]
)

# The tables of a run.  A committed run may lack the folder of a table or stage that has no rows.
RUN_TABLES = {
    "labelled": "entity_id bigint, prior_status string, prior_deadline date, listed boolean, action string, "
    "status string, deadline date",
    "ledger": "entity_id bigint, status string, deadline date",
    "outbox": "notice_id string, entity_id bigint, deadline date, to_address string, to_name string, "
    "from_address string, from_name string, subject string, body string",
    "audit": "entity_id bigint, stage string",
    "stage_counts": "stage string, entities bigint",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``.

    When it is unset on a local master (tests, a laptop), a fresh folder is
    created and set; on a cluster the setting is required, since a folder
    local to one machine would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) take the setting as it is.
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="dormancy-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_store_root(spark: SparkSession, label: str) -> str:
    """A fresh, empty store under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/dormancy/{label}-{uuid.uuid4().hex[:12]}"


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def read_text_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read whole text files (one row per file), or None when nothing matches."""
    try:
        return spark.read.text(path, wholetext=True)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


class RunStore:
    """Committed snapshots of daily runs under one root folder.

    A store has one writer at a time.  The commit table is read once per
    ``RunStore`` object and then kept up to date with its own commits, which
    saves a Spark job per lookup in long replays.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict[date, str]] | None = None

    def table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def attempt_path(self, run_date: date, attempt: str, table: str) -> str:
        head, _, rest = table.partition("/")
        path = f"{self.root}/{head}/run_date={run_date.isoformat()}/attempt={attempt}"
        return f"{path}/{rest}" if rest else path

    def new_attempt(self) -> str:
        return datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def write(self, df: DataFrame, run_date: date, attempt: str, table: str) -> str:
        """Write one table of an attempt; an empty frame still leaves a readable table."""
        path = self.attempt_path(run_date, attempt, table)
        df.write.mode("overwrite").parquet(path)
        return path

    def commit(self, run_date: date, attempt: str, kind: str = "run") -> None:
        """Make every table of the attempt visible at once."""
        self.commit_days([run_date], attempt, kind)

    def commit_days(self, run_dates: list[date], attempt: str, kind: str = "run") -> None:
        """Commit one attempt for several run dates with a single append."""
        now = datetime.now()
        rows = [(d, attempt, now, kind) for d in run_dates]
        self.spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/commits"
        )
        if self._known is not None:
            for d in run_dates:
                self._known.setdefault(kind, {})[d] = attempt

    def commits(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, f"{self.root}/commits", COMMITS_SCHEMA)

    def committed_attempts(self, kind: str = "run") -> list[tuple[date, str]]:
        """(run_date, attempt) of the latest committed attempt of every run date.

        The commit table holds one small row per committed run, so it is read
        on the driver.
        """
        if self._known is None:
            self._known = {}
            c = self.commits()
            if c is not None:
                rows = (
                    c.groupBy("kind", "run_date")
                    .agg(F.max(F.struct("committed_at", "attempt")).alias("last"))
                    .select("kind", "run_date", "last.attempt")
                    .collect()
                )
                for r in rows:
                    self._known.setdefault(r["kind"], {})[r["run_date"]] = r["attempt"]
        return sorted(self._known.get(kind, {}).items())

    def committed(self, run_date: date, kind: str = "run") -> str | None:
        for d, a in self.committed_attempts(kind):
            if d == run_date:
                return a
        return None

    def latest_before(self, run_date: date, kind: str = "run") -> tuple[date, str] | None:
        """The newest committed attempt dated strictly before ``run_date``."""
        before = [(d, a) for d, a in self.committed_attempts(kind) if d < run_date]
        return before[-1] if before else None

    def new_staging(self) -> str:
        """A folder for what one job derives on its way; no later job reads it."""
        return f"{self.root}/staging/{self.new_attempt()}"

    def read(self, run_date: date, attempt: str, table: str) -> DataFrame:
        """One table of an attempt, or one stage of it as ``audit/stage=<name>``; without a folder it is empty."""
        schema = "entity_id bigint" if table.startswith("audit/") else RUN_TABLES[table]
        stored = read_parquet_or_none(self.spark, self.attempt_path(run_date, attempt, table), schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def _all_days(self, table: str) -> DataFrame:
        schema = f"{RUN_TABLES[table]}, run_date date, attempt string"
        stored = read_parquet_or_none(self.spark, self.table_root(table), schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def read_attempt(self, attempt: str, table: str) -> DataFrame:
        """One table of all days that an attempt wrote, with their ``run_date``."""
        return self._all_days(table).where(F.col("attempt") == attempt).drop("attempt")

    def read_days(self, table: str, first: date, last: date) -> DataFrame:
        """One table of every committed day in a range, with its ``run_date``, read in one scan.

        The day range prunes partitions.  A semi join with the committed
        attempts, one per day, leaves out those that never committed.
        """
        pairs = [(d, a) for d, a in self.committed_attempts() if first <= d <= last]
        keys = self.spark.createDataFrame(pairs, "run_date date, attempt string")
        rows = self._all_days(table).where(F.col("run_date").between(F.lit(first), F.lit(last)))
        return rows.join(F.broadcast(keys), ["run_date", "attempt"], "left_semi").drop("attempt")

    def read_committed(self, run_date: date, table: str, kind: str = "run") -> DataFrame | None:
        a = self.committed(run_date, kind)
        return None if a is None else self.read(run_date, a, table)


VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class VersionedTable:
    """A table replaced by whole versions: ``versions/version=<n>`` plus commit rows.

    Each version is written completely before its commit row is appended;
    readers take the newest committed version.  The ``label`` of a version
    records which input it applied (a batch id, a date range), so a job can
    tell whether an input was applied already.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write_version(self, df: DataFrame, version: int, label: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/versions/version={version}")
        row = [(int(version), label, datetime.now())]
        self.spark.createDataFrame(row, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/commits"
        )

    def _commits(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, f"{self.root}/commits", VERSIONS_SCHEMA)

    def latest_version(self, below: int | None = None) -> int | None:
        """Newest committed version (below ``below`` if given), as one aggregated row."""
        c = self._commits()
        if c is None:
            return None
        if below is not None:
            c = c.where(F.col("version") < F.lit(below))
        return c.agg(F.max("version").alias("v")).collect()[0]["v"]

    def has_label(self, label: str) -> bool:
        """Whether some committed version records ``label``."""
        c = self._commits()
        return c is not None and c.where(F.col("label") == F.lit(label)).limit(1).count() > 0

    def read_version(self, version: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/versions/version={version}")

    def read_latest(self, schema: T.StructType) -> DataFrame:
        v = self.latest_version()
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.read_version(v, schema)
