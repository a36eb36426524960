"""Keep a stored last-login table current by merging new batches of logins.

Instead of rescanning the whole log for every run, the last-login table is
stored as versions; each new batch of logins is aggregated on its own and
merged by name (later ``last_seen``, summed count).  Every version records
the batch it applied, and a batch already applied is skipped, because
merging the same logins twice would double their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dormancy.operators.activity import last_login_per_name, merge_last_activity
from dormancy.policy import Policy
from dormancy.sources.store import VersionedTable
from dormancy.streaming.activity import LAST_ACTIVITY_SCHEMA


class LastActivityTable:
    """A versioned last-login table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def current(self) -> DataFrame:
        return self.table.read_latest(LAST_ACTIVITY_SCHEMA)

    def initialise(self, last: DataFrame, label: str) -> DataFrame:
        """Store a full last-login table as the first version (skipped if done)."""
        if self.table.latest_version() is None:
            self.table.write_version(last.select("name_key", "last_seen", "logins"), 0, label)
        return self.current()

    def apply_batch(self, batch_logins: DataFrame, label: str, p: Policy) -> DataFrame:
        """Merge one batch of raw logins, once; ``label`` names the batch.

        ``p`` decides the case rule and the upper time bound of counted logins.
        """
        if self.table.has_label(label):
            return self.current()
        version = (self.table.latest_version() or 0) + 1
        merged = merge_last_activity(self.current(), last_login_per_name(batch_logins, p))
        self.table.write_version(merged, version, label)
        return self.current()
