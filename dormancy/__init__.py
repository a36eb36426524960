"""Inactivity and retention analytics for a versioned service registry, on Spark.

Finds registered services that went idle or were never used, spares
exempt ones, picks a technical contact for each, writes warning notices to
an outbox table and keeps a ledger that follows every warning until the
service logs in again or becomes removable.
"""

from dormancy.policy import Policy

__all__ = ["Policy"]
