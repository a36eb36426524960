"""One complete expiry run, and replays of it over past days.

A run finds the candidates, resolves their contacts, advances the ledger and
writes four things for its run date: the audit stage tables (with counts),
the outbox of new notices, the labelled ledger and the next ledger.  One
commit row then makes them visible together (see ``RunStore``), so notices
and ledger can never disagree: a run that stops before its commit leaves
nothing behind that a reader would see, and its rerun starts from the same
prior ledger.

The prior ledger is the newest committed snapshot dated before the run date,
or the state of the imported ledger table when the store has none.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.operators.activity import daily_activity, last_login_from_daily
from dormancy.operators.candidates import (
    aged_entities,
    classify,
    expiry_candidates,
    flagged_entities,
    idle_entities,
    never_used_entities,
    seen_entities,
)
from dormancy.operators.contacts import technical_contacts
from dormancy.operators.ledger import LABELLED_COLUMNS, advance_ledger, ledger_state, next_ledger, opened
from dormancy.operators.notices import build_outbox
from dormancy.operators.registry import exempt_entities, scope_details
from dormancy.policy import Policy
from dormancy.sources.store import RunStore
from dormancy.sources.tables import Tables

STAGES = ["scope", "idle", "seen", "aged", "never_used", "flagged", "exempt", "candidates", "contacts"]


@dataclass
class RegistryFacts:
    """What a run needs from the registry alone: scope, exemptions, contacts.

    None of it depends on logins, so it can be computed once for runs that
    share a registry (the days of a backfill).  ``contacts`` holds the
    technical contact of every in-scope entity; a run keeps those of its
    candidates.
    """

    scope: DataFrame
    exempt: DataFrame
    contacts: DataFrame


def registry_facts(t: Tables, p: Policy) -> RegistryFacts:
    scope = scope_details(t.connections, t.revisions, p)
    exempt = exempt_entities(t.connections, t.metadata, p)
    contacts = technical_contacts(scope, t.connections, t.revisions, t.metadata, p)
    return RegistryFacts(scope, exempt, contacts)


def stored_registry_facts(store: RunStore, facts: RegistryFacts, folder: str) -> RegistryFacts:
    """Registry facts written below a new ``folder`` (which cuts their lineage) and read back."""
    stored = {}
    for name in ("scope", "exempt", "contacts"):
        getattr(facts, name).write.parquet(f"{folder}/{name}")
        stored[name] = store.spark.read.parquet(f"{folder}/{name}")
    return RegistryFacts(**stored)


@dataclass
class RunSets:
    """The intermediate sets of one run, as lazy frames over shared inputs.

    ``classified`` is the only frame that depends on the login log; it
    carries a ``listed`` flag (a candidate with a technical contact), so
    every stage, the ledger and the outbox derive from one aggregate of the
    log.  ``facts`` holds the registry-only frames.
    """

    classified: DataFrame
    facts: RegistryFacts

    @property
    def exempt(self) -> DataFrame:
        return self.facts.exempt

    @property
    def candidates(self) -> DataFrame:
        return expiry_candidates(self.classified)

    @property
    def listed(self) -> DataFrame:
        """Ids of the candidates that have a technical contact."""
        return self.classified.where("listed").select("entity_id")

    @property
    def contacts(self) -> DataFrame:
        """Technical contacts of the candidates (registry contacts of the listed ids)."""
        return self.facts.contacts.join(self.listed, "entity_id", "left_semi")

    def stage(self, name: str) -> DataFrame:
        """The entities of one stage: ``entity_id`` plus that stage's columns."""
        c = self.classified
        frames = {
            "scope": lambda: c.select("entity_id", "current_rev", "name", "created_at"),
            "idle": lambda: idle_entities(c),
            "seen": lambda: seen_entities(c),
            "aged": lambda: aged_entities(c),
            "never_used": lambda: never_used_entities(c),
            "flagged": lambda: flagged_entities(c),
            "exempt": lambda: self.exempt,
            "candidates": lambda: self.candidates,
            "contacts": lambda: self.listed,
        }
        return frames[name]()

    def stage_rows(self) -> DataFrame:
        """Every stage's entity ids in one frame: ``stage, entity_id``.

        The stages defined on the classified frame come from one pass over
        it (each row explodes into the stages it belongs to); the exempt
        entities, of any type and state, are appended.
        """
        c = self.classified
        tags = F.array(
            F.lit("scope"),
            F.when(F.col("idle"), F.lit("idle")),
            F.when(F.col("seen"), F.lit("seen")),
            F.when(F.col("aged"), F.lit("aged")),
            F.when(F.col("never_used"), F.lit("never_used")),
            F.when(F.col("reason").isNotNull(), F.lit("flagged")),
            F.when(F.col("reason").isNotNull() & ~F.col("exempt"), F.lit("candidates")),
            F.when(F.col("listed"), F.lit("contacts")),
        )
        rows = c.select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("stage"), "entity_id")
        return rows.unionByName(self.exempt.select(F.lit("exempt").alias("stage"), "entity_id"))


def run_sets(
    t: Tables, p: Policy, last: DataFrame | None = None, facts: RegistryFacts | None = None
) -> RunSets:
    """Build the run's sets; nothing is computed yet."""
    facts = registry_facts(t, p) if facts is None else facts
    classified = classify(t, p, last, exempt=facts.exempt, scope=facts.scope)
    has_contact = facts.contacts.select("entity_id", F.lit(True).alias("__contact"))
    listed = F.col("reason").isNotNull() & ~F.col("exempt") & F.coalesce("__contact", F.lit(False))
    classified = classified.join(has_contact, "entity_id", "left").select(
        *classified.columns, listed.alias("listed")
    )
    return RunSets(classified, facts)


def stage_counts(stage_rows: DataFrame) -> DataFrame:
    """Rows per stage, all nine stages present (0 for an empty stage)."""
    spark = stage_rows.sparkSession
    names = spark.createDataFrame([(s,) for s in STAGES], "stage string")
    counts = stage_rows.groupBy("stage").agg(F.count(F.lit(1)).alias("entities"))
    out = names.join(counts, "stage", "left")
    return out.select("stage", F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"))


def prior_ledger(store: RunStore, t: Tables, run_date: date) -> DataFrame:
    """Newest committed ledger dated before the run, else the imported ledger's state."""
    prev = store.latest_before(run_date)
    if prev is None:
        return ledger_state(t.ledger)
    return store.read(prev[0], prev[1], "ledger")


def write_audit(store: RunStore, run_date: date, attempt: str, sets: RunSets) -> DataFrame:
    """Write one audit table per stage and the stage counts; returns the audit rows read back.

    All stages are written by one job, as folders ``audit/stage=<name>``.  A
    stage without rows then gets an empty table of its own, so every stage can
    be read, also when no stage has any.
    """
    rows = sets.stage_rows()
    path = store.attempt_path(run_date, attempt, "audit")
    rows.write.mode("overwrite").partitionBy("stage").parquet(path)
    audit = store.spark.read.schema(rows.schema).parquet(path)
    store.write(stage_counts(audit), run_date, attempt, "stage_counts")
    counts = store.read(run_date, attempt, "stage_counts")
    for row in counts.where(F.col("entities") == 0).collect():
        store.write(rows.limit(0).drop("stage"), run_date, attempt, f"audit/stage={row['stage']}")
    return store.spark.read.schema(rows.schema).parquet(path).select(rows.columns)


class ExpiryRun:
    """One attempt at the run of a date; its steps may be called one by one.

    ``execute`` performs them all and commits.  Calling the steps separately
    lets an operator drill a recovery: an attempt stopped after
    ``write_outbox`` is invisible, and the next attempt redoes the date.
    """

    def __init__(
        self,
        store: RunStore,
        t: Tables,
        p: Policy,
        last: DataFrame | None = None,
        facts: RegistryFacts | None = None,
    ):
        self.store = store
        self.t = t
        self.p = p
        self.run_date = p.today
        self.attempt = store.new_attempt()
        self.sets = run_sets(t, p, last, facts)
        self._cached = [self.sets.classified, self.sets.facts.exempt, self.sets.facts.contacts]
        for df in self._cached:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        self.prior = prior_ledger(store, t, self.run_date)
        self.labelled = advance_ledger(self.prior, self.sets.listed, p)

    def _write(self, df: DataFrame, table: str) -> str:
        return self.store.write(df, self.run_date, self.attempt, table)

    def write_audit(self) -> None:
        write_audit(self.store, self.run_date, self.attempt, self.sets)

    def write_labelled(self) -> None:
        """Materialise the labelled ledger; outbox and next ledger are read from it."""
        self._write(self.labelled, "labelled")

    def write_outbox(self) -> None:
        labelled = self.store.read(self.run_date, self.attempt, "labelled")
        self._write(build_outbox(opened(labelled), self.sets.facts.contacts, self.p), "outbox")

    def write_ledger(self) -> None:
        labelled = self.store.read(self.run_date, self.attempt, "labelled")
        self._write(next_ledger(labelled), "ledger")

    def commit(self) -> None:
        self.store.commit(self.run_date, self.attempt)

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()

    def execute(self) -> DataFrame:
        try:
            self.write_labelled()
            self.write_audit()
            self.write_outbox()
            self.write_ledger()
            self.commit()
        finally:
            self.release()
        return self.store.read(self.run_date, self.attempt, "labelled")


def run_expiry(
    store: RunStore,
    t: Tables,
    p: Policy,
    last: DataFrame | None = None,
    redo: bool = False,
    facts: RegistryFacts | None = None,
) -> DataFrame:
    """Run the expiry job for ``p.as_of`` and return its labelled ledger.

    A date that is already committed is not run again unless ``redo`` is set;
    its committed result is returned, so starting a finished date changes
    nothing.
    """
    if not redo:
        done = store.read_committed(p.today, "labelled")
        if done is not None:
            return done
    return ExpiryRun(store, t, p, last, facts).execute()


def committed_outbox(store: RunStore, run_date: date) -> DataFrame | None:
    """The outbox of the committed attempt of a date; uncommitted attempts stay invisible."""
    return store.read_committed(run_date, "outbox")


def backfill(store: RunStore, t: Tables, p: Policy, first_day: date, last_day: date) -> DataFrame:
    """Make the daily run for every day from ``first_day`` to ``last_day``, one after the other.

    Each day runs at its own midnight with the logins before it; its prior is
    the ledger the previous day committed.  The log is rolled up once per name
    and day, and each day's last logins derive from that.  Days
    already committed are taken as they are, so a replay that stopped resumes
    after its last committed day.
    """
    days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    committed = {d for d, _ in store.committed_attempts()}
    todo = [d for d in days if d not in committed]
    if todo:
        folder = store.new_staging()
        until = datetime.combine(last_day, datetime.min.time())
        if not p.compat:
            daily_activity(t.logins, p, until=until).write.parquet(f"{folder}/daily")
            daily = store.spark.read.parquet(f"{folder}/daily")
        facts = stored_registry_facts(store, registry_facts(t, p), folder)
        for d in todo:
            last = None if p.compat else last_login_from_daily(daily, d)
            run_expiry(store, t, p.with_(as_of=datetime.combine(d, datetime.min.time())), last=last, facts=facts)
    return store.read_days("labelled", first_day, last_day).select("run_date", *LABELLED_COLUMNS)
