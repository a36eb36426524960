"""Replay the daily expiry run over a range of days, many days per Spark job.

Whether an entity is *listed* on a day (a candidate with a technical
contact) depends on the registry and the logins before that day, never on
the ledger.  So every day's classification is computed at once:

* the log is rolled up per service name and login day once;
* a running maximum over each name's days gives its last login as of every
  run day;
* the in-scope entities are spread over the run days (a bounded ``sequence``)
  and classified with per-day cut-offs.

The ledger then evolves per entity as a fold over the run days
(``aggregate`` over an array of at most one element per day), applying the
same transition rules as a single run.  It advances in blocks of days: the
tables of a block are written in the run store layout and committed together,
so a replay that stops loses one block at most.  Committed days are never
redone, wherever they lie in the range; the days after them start from their
stored ledger.  What a replay derives from its inputs is stored for that
replay alone, so later ones see changed registries, logins and settings.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions import date_lit
from dormancy.operators.activity import daily_activity, name_key
from dormancy.operators.ledger import LABELLED_COLUMNS, LEDGER_COLUMNS
from dormancy.operators.notices import build_outbox
from dormancy.plans.run import STAGES, RegistryFacts, prior_ledger, registry_facts, stored_registry_facts
from dormancy.policy import Policy
from dormancy.sources.store import RunStore
from dormancy.sources.tables import Tables

BLOCK_DAYS = 8


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def _blocks(days: list[date], length: int) -> list[tuple[date, date]]:
    """First and last day of blocks of consecutive days, none longer than ``length``."""
    blocks: list[tuple[date, date]] = []
    for d in days:
        if blocks and d == blocks[-1][1] + timedelta(days=1) and (d - blocks[-1][0]).days < length:
            blocks[-1] = (blocks[-1][0], d)
        else:
            blocks.append((d, d))
    return blocks


def last_seen_by_day(daily: DataFrame, p: Policy, first: date, last: date) -> DataFrame:
    """Each name's last login and count as of every run day (logins before that day).

    A name's row changes on the days after its logins and holds until the next
    change.  Under ``compat`` all logins count on every day, as in a single run.
    """
    if p.compat:
        changes = daily.withColumn("run_date", date_lit(first))
    else:
        counted = daily.where(F.col("login_date") < date_lit(last))
        changes = counted.withColumn("run_date", F.greatest(F.date_add("login_date", 1), date_lit(first)))
    changes = changes.groupBy("name_key", "run_date").agg(
        F.max("last_seen").alias("last_seen"), F.sum("logins").alias("logins")
    )
    so_far = Window.partitionBy("name_key").orderBy("run_date")
    held = changes.select(
        "name_key",
        "run_date",
        F.coalesce(F.date_sub(F.lead("run_date").over(so_far), 1), date_lit(last)).alias("until"),
        F.max("last_seen").over(so_far).alias("last_seen"),
        F.sum("logins").over(so_far).cast("bigint").alias("logins"),
    )
    days = F.explode(F.sequence("run_date", "until")).alias("run_date")
    return held.select("name_key", days, "last_seen", "logins")


def _between(rows: DataFrame, first: date, last: date) -> DataFrame:
    return rows.where(F.col("run_date").between(date_lit(first), date_lit(last)))


def _on_days(rows: DataFrame, first: date, last: date) -> DataFrame:
    """Rows repeated for each ``run_date`` they hold on: ``held_from`` to ``held_until``, or every day without these."""
    start, end = date_lit(first), date_lit(last)
    if "held_from" in rows.columns:
        rows = rows.where((F.col("held_from") <= end) & (F.col("held_until") >= start))
        start, end = F.greatest("held_from", start), F.least("held_until", end)
    return rows.select("*", F.explode(F.sequence(start, end)).alias("run_date"))


def classify_days(facts: RegistryFacts, by_day: DataFrame, p: Policy, first: date, last: date) -> DataFrame:
    """Stage flags of every in-scope entity on every run day (run at the day's midnight).

    Facts with ``held_from`` and ``held_until`` hold on these days, others on
    all.  They meet before they are repeated for every day.
    """
    scope = facts.scope.withColumn("name_key", name_key("name", p.ignore_case))
    for rows, flag in ((facts.exempt, "__exempt"), (facts.contacts, "__contact")):
        keys = [c for c in ("entity_id", "held_from") if c in rows.columns]
        scope = scope.join(rows.select(*keys, F.lit(True).alias(flag)), keys, "left")
    joined = _on_days(scope, first, last).join(by_day, ["name_key", "run_date"], "left")
    as_of = F.col("run_date").cast("timestamp_ntz")
    seen = F.coalesce(F.col("last_seen") < as_of, F.lit(False))
    idle = F.coalesce(F.col("last_seen") < as_of - F.expr(f"INTERVAL {p.idle_days} DAYS"), F.lit(False))
    aged = F.coalesce(F.col("created_at") < as_of - F.expr(f"INTERVAL {p.grace_days} DAYS"), F.lit(False))
    never_used = aged & ~seen
    flagged = idle | never_used
    exempt_flag = F.coalesce("__exempt", F.lit(False))
    candidate = flagged & ~exempt_flag
    return joined.select(
        "run_date",
        "entity_id",
        idle.alias("idle"),
        seen.alias("seen"),
        aged.alias("aged"),
        never_used.alias("never_used"),
        flagged.alias("flagged"),
        candidate.alias("candidate"),
        (candidate & F.coalesce("__contact", F.lit(False))).alias("listed"),
    )


_ROW_TYPE = (
    "struct<run_date:date,prior_status:string,prior_deadline:date,listed:boolean,"
    "action:string,status:string,deadline:date>"
)


def _fold_expression(p: Policy, first: date, last: date) -> str:
    """SQL of the per-entity fold over the run days; yields the labelled rows."""
    if p.compat:
        promote = "WHEN acc.deadline = d THEN 'promote'"
    else:
        promote = "WHEN v.l AND acc.deadline <= d THEN 'promote'"
    action = (
        "CASE WHEN acc.status = 'removable' THEN 'stay' "
        "WHEN acc.status IS NULL AND v.l THEN 'open' "
        "WHEN acc.status IS NULL THEN CAST(NULL AS STRING) "
        f"{promote} "
        "WHEN v.l THEN 'carry' ELSE 'release' END"
    )
    status = (
        "CASE WHEN a IN ('stay', 'promote') THEN 'removable' "
        "WHEN a IN ('open', 'carry') THEN 'pending' ELSE CAST(NULL AS STRING) END"
    )
    deadline = (
        f"CASE WHEN a = 'open' THEN date_add(d, {p.notice_days}) "
        "WHEN a = 'carry' THEN acc.deadline ELSE CAST(NULL AS DATE) END"
    )
    row = (
        "named_struct('run_date', d, 'prior_status', acc.status, 'prior_deadline', acc.deadline, "
        f"'listed', v.l, 'action', a, 'status', {status}, 'deadline', {deadline})"
    )
    step = (
        "transform(array(named_struct('l', coalesce(array_contains(listed_days, d), false))), v -> "
        f"transform(array({action}), a -> "
        "CASE WHEN a IS NULL THEN acc ELSE named_struct("
        f"'status', {status}, 'deadline', {deadline}, 'rows', array_append(acc.rows, {row})) END"
        ")[0])[0]"
    )
    return (
        f"aggregate(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}', INTERVAL 1 DAY), "
        "named_struct('status', prior_status, 'deadline', prior_deadline, "
        f"'rows', CAST(array() AS array<{_ROW_TYPE}>)), "
        f"(acc, d) -> {step}, acc -> acc.rows)"
    )


def evolve_ledger(prior: DataFrame, listed: DataFrame, p: Policy, first: date, last: date) -> DataFrame:
    """Labelled ledger rows of every run day: ``run_date`` plus the labelled columns.

    ``prior`` is the ledger state before ``first``; ``listed`` holds
    ``run_date, entity_id`` of the listed entities.  Per entity, the listed
    days are at most the number of run days.
    """
    days = listed.groupBy("entity_id").agg(F.collect_set("run_date").alias("listed_days"))
    start = prior.select("entity_id", F.col("status").alias("prior_status"), F.col("deadline").alias("prior_deadline"))
    ents = start.join(days, "entity_id", "full_outer")
    rows = ents.select("entity_id", F.explode(F.expr(_fold_expression(p, first, last))).alias("r"))
    return rows.select("r.run_date", "entity_id", *[f"r.{c}" for c in LABELLED_COLUMNS if c != "entity_id"])


def _stage_rows(days: DataFrame, facts: RegistryFacts, first: date, last: date) -> DataFrame:
    tags = F.array(
        F.lit("scope"),
        *[F.when(F.col(s), F.lit(s)) for s in ("idle", "seen", "aged", "never_used", "flagged")],
        F.when(F.col("candidate"), F.lit("candidates")),
        F.when(F.col("listed"), F.lit("contacts")),
    )
    rows = days.select("run_date", "entity_id", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("stage"))
    exempt = _on_days(facts.exempt, first, last).select("run_date", "entity_id", F.lit("exempt").alias("stage"))
    return rows.unionByName(exempt)


def vectorised_backfill(
    store: RunStore,
    t: Tables,
    p: Policy,
    first_day: date,
    last_day: date,
    block_days: int = BLOCK_DAYS,
    facts: RegistryFacts | None = None,
) -> DataFrame:
    """Replay the daily run for every day from ``first_day`` to ``last_day``.

    Returns ``run_date`` plus the labelled ledger columns of every day.  A
    day's prior is the newest committed ledger before it, or the state of the
    input ledger.  Logins count before each day's midnight.  ``facts`` may
    give each day its own registry (see ``history.dated_facts``); by default
    every day uses the registry in ``t``.
    """
    committed = {d for d, _ in store.committed_attempts()}
    todo = [d for d in _days(first_day, last_day) if d not in committed]
    if todo:
        days, facts = _store_classified(store, t, p, facts or registry_facts(t, p), todo[0], todo[-1])
        for first, last in _blocks(todo, block_days):
            _replay(store, t, p, days, facts, first, last)
    return store.read_days("labelled", first_day, last_day).select("run_date", *LABELLED_COLUMNS)


def _store_classified(
    store: RunStore, t: Tables, p: Policy, facts: RegistryFacts, first: date, last: date
) -> tuple[DataFrame, RegistryFacts]:
    """Every day's stage flags and the registry facts, stored for this replay."""
    folder = store.new_staging()
    until = None if p.compat else datetime.combine(last, datetime.min.time())
    facts = stored_registry_facts(store, facts, folder)
    by_day = last_seen_by_day(daily_activity(t.logins, p, until=until), p, first, last)
    classify_days(facts, by_day, p, first, last).write.parquet(f"{folder}/days")
    return store.spark.read.parquet(f"{folder}/days"), facts


def _replay(
    store: RunStore, t: Tables, p: Policy, days: DataFrame, facts: RegistryFacts, first: date, last: date
) -> None:
    """Advance the ledger over one block of days and commit them together."""
    attempt = store.new_attempt()
    days = _between(days, first, last)

    def write(rows: DataFrame, table: str, *parts: str) -> None:
        # Rebalancing gathers each day's rows into few files and still splits a large day.
        rows = store.spark.sql(f"SELECT /*+ REBALANCE({', '.join(('run_date', *parts))}) */ * FROM {{rows}}", rows=rows)
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
            "run_date", "attempt", *parts
        ).parquet(store.table_root(table))

    listed = days.where("listed").select("run_date", "entity_id")
    write(evolve_ledger(prior_ledger(store, t, first), listed, p, first, last), "labelled")
    labelled = _between(store.read_attempt(attempt, "labelled"), first, last)
    write(labelled.where(F.col("status").isNotNull()).select("run_date", *LEDGER_COLUMNS), "ledger")
    opened = labelled.where(F.col("action") == "open").select("run_date", "entity_id", "deadline")
    write(build_outbox(opened, facts.contacts, p), "outbox")
    stage_rows = _stage_rows(days, facts, first, last).select("run_date", "stage", "entity_id")
    write(stage_rows, "audit", "stage")

    grid = store.spark.createDataFrame([(d, s) for d in _days(first, last) for s in STAGES], "run_date date, stage string")
    counts = stage_rows.groupBy("run_date", "stage").agg(F.count(F.lit(1)).alias("entities"))
    every = grid.join(counts, ["run_date", "stage"], "left")
    write(every.select("run_date", "stage", F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities")), "stage_counts")
    store.commit_days(_days(first, last), attempt)
