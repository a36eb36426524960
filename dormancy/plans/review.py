"""Second looks at a run: removals judged anew, settings compared, and runs corrected for late logins."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions import ts_lit
from dormancy.operators.activity import attach_last_activity, counted_logins, last_login_per_name
from dormancy.operators.candidates import classify
from dormancy.plans.backfill import vectorised_backfill
from dormancy.plans.run import prior_ledger, run_sets
from dormancy.policy import Policy
from dormancy.sources.store import RunStore
from dormancy.sources.tables import Tables


def removal_review(removable: DataFrame, t: Tables, p: Policy) -> DataFrame:
    """Whether each entity marked removable is still an expiry candidate, and if not, why it must stay.

    ``t`` may hold later or further logins than the run that marked them.
    ``objection`` is NULL for entities that may go, else the first that applies of
    ``not_registered``, ``out_of_scope``, ``not_flagged`` and ``exempt``.  A missing
    contact is no objection.
    """
    last = last_login_per_name(t.logins, p)
    entities = t.connections.select(F.col("id").alias("entity_id"), "name", F.lit(True).alias("registered"))
    known = removable.select("entity_id").distinct().join(entities, "entity_id", "left")
    named = attach_last_activity(known, last, p)
    judged = classify(t, p, last).select("entity_id", F.lit(True).alias("scoped"), "reason", "exempt")
    objection = (
        F.when(F.col("registered").isNull(), "not_registered")
        .when(F.col("scoped").isNull(), "out_of_scope")
        .when(F.col("reason").isNull(), "not_flagged")
        .when(F.col("exempt"), "exempt")
    )
    return named.join(judged, "entity_id", "left").select("entity_id", "name", "last_seen", objection.alias("objection"))


def policy_impact(
    t: Tables, p: Policy, states: Sequence[str], idle_days: Sequence[int], grace_days: Sequence[int]
) -> DataFrame:
    """How many entities each combination of settings would flag and warn.

    One row per combination: ``state, idle_days, grace_days`` and the numbers
    ``idle, never_used, candidates, contacts``.  The log is reduced once; the
    entities of a state are classified once and then counted under all limits.
    """
    last = last_login_per_name(t.logins, p)
    counts = []
    for state in states:
        sets = run_sets(t, p.with_(state=state), last)
        reachable = sets.facts.contacts.select("entity_id", F.lit(True).alias("reachable"))
        entities = sets.classified.join(reachable, "entity_id", "left")
        sums = []
        for idle in idle_days:
            quiet = F.col("last_seen") < ts_lit(p.as_of - timedelta(days=idle))
            for grace in grace_days:
                unused = ~F.col("seen") & (F.col("created_at") < ts_lit(p.as_of - timedelta(days=grace)))
                candidate = (F.coalesce(quiet, F.lit(False)) | F.coalesce(unused, F.lit(False))) & ~F.col("exempt")
                numbers = {"idle": quiet, "never_used": unused, "candidates": candidate, "contacts": candidate & F.col("reachable")}
                found = [F.count_if(test).alias(name) for name, test in numbers.items()]
                limits = F.lit(state).alias("state"), F.lit(idle).alias("idle_days"), F.lit(grace).alias("grace_days")
                sums.append(F.struct(*limits, *found))
        counts.append(entities.agg(F.array(*sums).alias("row")).select(F.inline("row")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def correct_runs(
    store: RunStore, corrected: RunStore, t: Tables, late: DataFrame, p: Policy, first: date, last: date
) -> DataFrame:
    """Committed daily runs redone with logins that arrived late, and what that changes.

    ``store`` holds the runs of ``first`` to ``last``, which counted ``t.logins``;
    ``late`` holds further logins.  Every run from the first day they can matter on
    is committed to ``corrected`` with its ledger, outbox and audit tables, each day
    starting from the corrected day before.  Started again after a stop, the
    correction goes on after its last committed days.

    Returns a row per run and entity whose ledger row differs: ``run_date,
    entity_id`` and the old and new ``action, status, deadline``, NULL where a side
    has no row.
    """
    until = p.with_(as_of=datetime.combine(last, datetime.min.time()))
    earliest = counted_logins(late, until).agg(F.min("loginstamp")).first()[0]
    start = last + timedelta(days=1) if earliest is None else max(first, earliest.date() + timedelta(days=1))
    columns = ["action", "status", "deadline"]

    def rows(of: DataFrame, side: str) -> DataFrame:
        return of.select("run_date", "entity_id", F.struct(*columns).alias(side))

    old = rows(store.read_days("labelled", start, last), "old")
    if start > last:
        new = rows(store.read_days("labelled", start, last), "new")
    else:
        both = Tables(
            t.connections, t.revisions, t.logins.unionByName(late.select(t.logins.columns)), t.metadata, prior_ledger(store, t, start)
        )
        new = rows(vectorised_backfill(corrected, both, p, start, last), "new")
    changed = old.join(new, ["run_date", "entity_id"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    values = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("old", "new") for name in columns]
    return changed.select("run_date", "entity_id", *values)
