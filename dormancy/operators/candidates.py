"""Expiry candidates: idle or never-used in-scope entities that are not exempt.

The stages of a run (scope, idle, seen, aged, never used, flagged, exempt,
candidates) are all derived from one *classified* frame: the scope left-joined
once to the last-login table, plus an exemption flag.  The log is therefore
aggregated once per run, and each stage is a filter of that frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions import ts_lit
from dormancy.operators.activity import attach_last_activity, last_login_per_name
from dormancy.operators.keyed import exclude_keys, older_than, prefer_left
from dormancy.operators.registry import entity_scope, exempt_entities, scope_details
from dormancy.policy import Policy
from dormancy.sources.tables import Tables

SCOPE_COLUMNS = ["entity_id", "current_rev", "name", "created_at"]
SEEN_COLUMNS = ["entity_id", "current_rev", "name", "last_seen"]
CANDIDATE_COLUMNS = ["entity_id", "current_rev", "name", "last_seen", "created_at", "reason"]
DETAIL_COLUMNS = ["entity_name", "type", "state"]


def scope_activity(
    t: Tables, p: Policy, last: DataFrame | None = None, scope: DataFrame | None = None
) -> DataFrame:
    """Each in-scope entity with ``last_seen`` and ``logins`` under its registry name.

    ``last`` may be a precomputed last-login table for this run (for example
    one merged incrementally); by default the log is aggregated here.
    ``scope`` may be a precomputed ``scope_details``.  The current revision's
    name, type and state ride along, so later steps need not join the
    registry again.
    """
    if last is None:
        last = last_login_per_name(t.logins, p)
    if scope is None:
        scope = scope_details(t.connections, t.revisions, p)
    return attach_last_activity(scope, last, p).select(*SCOPE_COLUMNS, "last_seen", "logins", *DETAIL_COLUMNS)


def entity_last_activity(t: Tables, p: Policy) -> DataFrame:
    """Each in-scope entity with the last login under its registry name."""
    return scope_activity(t, p).select(*SCOPE_COLUMNS, "last_seen", "logins")


def classify(
    t: Tables,
    p: Policy,
    last: DataFrame | None = None,
    exempt: DataFrame | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Flag every in-scope entity with its stage memberships.

    ``seen``: a counted login before ``as_of`` (under ``compat`` the latest
    login may lie after ``as_of``; it is then not seen).  ``idle``: seen and
    the latest login is before the idle cutoff.  ``aged``: registered before
    the grace cutoff.  ``never_used``: aged and not seen.  ``exempt`` comes
    from the OAuth exemption, a semi join against the attribute table; a
    precomputed exemption frame may be passed in ``exempt``.
    """
    act = scope_activity(t, p, last, scope)
    if exempt is None:
        exempt = exempt_entities(t.connections, t.metadata, p)
    flags = exempt.select("entity_id", F.lit(True).alias("__exempt"))
    joined = act.join(flags, "entity_id", "left")
    last_seen = F.col("last_seen")
    seen = last_seen.isNotNull() & (last_seen < ts_lit(p.as_of))
    idle = F.coalesce(last_seen < ts_lit(p.idle_cutoff), F.lit(False))
    aged = F.coalesce(F.col("created_at") < ts_lit(p.grace_cutoff), F.lit(False))
    never_used = aged & ~seen
    reason = F.when(idle, F.lit("idle")).when(never_used, F.lit("never_used"))
    keep = [c for c in act.columns if c != "last_seen"]
    return joined.select(
        *keep,
        F.when(seen | idle, last_seen).alias("last_seen"),
        seen.alias("seen"),
        idle.alias("idle"),
        aged.alias("aged"),
        never_used.alias("never_used"),
        F.coalesce("__exempt", F.lit(False)).alias("exempt"),
        reason.alias("reason"),
    )


def idle_entities(classified: DataFrame) -> DataFrame:
    return classified.where("idle").select(*SEEN_COLUMNS)


def seen_entities(classified: DataFrame) -> DataFrame:
    return classified.where("seen").select(*SEEN_COLUMNS)


def aged_entities(classified: DataFrame) -> DataFrame:
    return classified.where("aged").select(*SCOPE_COLUMNS)


def never_used_entities(classified: DataFrame) -> DataFrame:
    return classified.where("never_used").select(*SCOPE_COLUMNS)


def flagged_entities(classified: DataFrame) -> DataFrame:
    """Idle and never-used entities with their reason; exemptions not yet applied."""
    return classified.where(F.col("reason").isNotNull()).select(*CANDIDATE_COLUMNS)


def expiry_candidates(classified: DataFrame, details: bool = False) -> DataFrame:
    """Flagged entities that are not exempt.

    With ``details`` the current revision's name, type and state are kept,
    which is what contact resolution needs.
    """
    cols = CANDIDATE_COLUMNS + (DETAIL_COLUMNS if details else [])
    return classified.where(F.col("reason").isNotNull() & ~F.col("exempt")).select(*cols)


def find_candidates(t: Tables, p: Policy, last: DataFrame | None = None, details: bool = False) -> DataFrame:
    """The expiry candidates of a run, in one plan."""
    return expiry_candidates(classify(t, p, last), details)


def unfused_candidates(t: Tables, p: Policy) -> DataFrame:
    """The candidates computed step by step as set algebra, without the fused plan.

    idle and seen from the last-login table, aged from the registration
    time, never used = aged minus seen, flagged = idle plus never used (left
    wins), candidates = flagged minus exempt.  Slower (the stages are separate
    plans), but each step is a plain keyed set operation; it cross-checks
    ``find_candidates``.
    """
    last = last_login_per_name(t.logins, p)
    scope = entity_scope(t.connections, t.revisions, p)
    act = attach_last_activity(scope, last, p)
    seen = act.where(F.col("last_seen") < ts_lit(p.as_of))
    idle = seen.where(F.col("last_seen") < ts_lit(p.idle_cutoff))
    aged = older_than(scope, "created_at", p.as_of, p.grace_days)
    never = exclude_keys(aged, seen, "entity_id")
    idle_rows = idle.select(*SCOPE_COLUMNS, "last_seen", F.lit("idle").alias("reason"))
    never_rows = never.select(*SCOPE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("last_seen"),
                              F.lit("never_used").alias("reason"))
    flagged = prefer_left(idle_rows, never_rows, "entity_id")
    return exclude_keys(flagged, exempt_entities(t.connections, t.metadata, p), "entity_id").select(*CANDIDATE_COLUMNS)
