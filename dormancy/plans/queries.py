"""The standard expiry queries over a folder of input tables.

Each function takes a Spark session and the folder holding the Parquet
tables (``connections``, ``connection_revisions``, ``login_log``,
``entity_metadata``, ``expiry_ledger``, ``ledger_files``) and returns a
DataFrame.  They all use the standard run settings below: a run at
2026-07-01 00:00:00 for test-state service providers with the default
thresholds (180 idle days, 60 grace days, 14 notice days), comparisons
ignoring case, and notices routed to the service desk.

Queries that write (runs, ingests, streams) write into a fresh store under
the session's checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators import activity as act
from dormancy.operators import audience
from dormancy.operators import candidates as cand
from dormancy.operators import contacts as con
from dormancy.operators import holders
from dormancy.operators import ledger as led
from dormancy.operators import near_names
from dormancy.operators import notices as note
from dormancy.operators import registry as reg
from dormancy.plans.backfill import vectorised_backfill
from dormancy.plans.cleanup import remove_from_registry
from dormancy.plans.history import dated_facts
from dormancy.plans import review
from dormancy.plans.incremental import LastActivityTable
from dormancy.plans.run import ExpiryRun, RunSets, run_expiry, run_sets, stage_counts as count_stages
from dormancy.plans.run import write_audit
from dormancy.policy import Policy
from dormancy.sources.ingest import ingest_login_log, ingest_registry
from dormancy.sources.ledger_files import current_ledger, import_ledger_files, write_ledger_documents
from dormancy.sources.store import RunStore, new_store_root
from dormancy.sources.tables import Tables, load_tables, scan_table, table_path
from dormancy.streaming.activity import single_file_glob, stream_last_activity, stream_pending_logins

# Standard run: time, service-desk and sender settings.
RUN_AS_OF = datetime(2026, 7, 1, 0, 0, 0)
DESK_ADDRESS = "desk@federation.example"
DESK_NAME = "Service Desk"
FROM_ADDRESS = "noreply@federation.example"
FROM_NAME = "Federation Registry"

STANDARD = Policy(
    as_of=RUN_AS_OF,
    desk_address=DESK_ADDRESS,
    desk_name=DESK_NAME,
    from_address=FROM_ADDRESS,
    from_name=FROM_NAME,
)
COMPAT = STANDARD.with_(compat=True)
CASE_SENSITIVE = STANDARD.with_(ignore_case=False)
PRODUCTION = STANDARD.with_(state="prodaccepted")
PROVIDERS = STANDARD.with_(entity_type="saml20-idp")
CONTACT_ROUTE = STANDARD.with_(route="contact")

# Incremental merge: the stored table covers logins before the first of June,
# the batch the month of June.
MERGE_STORED_AS_OF = datetime(2026, 6, 1, 0, 0, 0)
BACKFILL_FIRST_DAY = date(2026, 6, 1)
BACKFILL_LAST_DAY = date(2026, 7, 1)


def _t(spark: SparkSession, sf_dir: str) -> Tables:
    return load_tables(spark, sf_dir)


def _classified(spark: SparkSession, sf_dir: str, p: Policy = STANDARD) -> DataFrame:
    return cand.classify(_t(spark, sf_dir), p)


def _candidates(t: Tables, p: Policy = STANDARD) -> DataFrame:
    return cand.find_candidates(t, p)


def _contacts(t: Tables, p: Policy = STANDARD) -> DataFrame:
    return con.technical_contacts(cand.find_candidates(t, p, details=True), t.connections, t.revisions, t.metadata, p)


def _labelled(t: Tables, p: Policy = STANDARD, sets: RunSets | None = None) -> DataFrame:
    sets = run_sets(t, p) if sets is None else sets
    return led.advance_ledger(led.ledger_state(t.ledger), sets.listed, p)


def _opened_with_contacts(t: Tables, p: Policy = STANDARD) -> tuple[DataFrame, DataFrame]:
    """Opened ledger entries and the registry's contacts.

    The ledger depends on the log only through the classified frame; the
    contact details come from the registry alone, so the log is aggregated
    once.
    """
    sets = run_sets(t, p)
    return led.opened(_labelled(t, p, sets)), sets.facts.contacts


# Registry ---------------------------------------------------------------


def current_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each registry entity joined to the revision its pointer names (lowest row id among repeats)."""
    t = _t(spark, sf_dir)
    return reg.current_revisions(t.connections, t.revisions)


def entity_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities whose current revision is a test-state service provider."""
    t = _t(spark, sf_dir)
    return reg.entity_scope(t.connections, t.revisions, STANDARD)


def scope_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every revision row of the wanted type and state, whatever the pointer says."""
    return reg.scope_revisions(_t(spark, sf_dir).revisions, STANDARD)


def created_before_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities registered more than 60 days before the run, of any type and state."""
    return reg.created_before(_t(spark, sf_dir).connections, STANDARD, days=60)


def gadget_url_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities with a gadget URL attribute in any revision; an empty URL counts."""
    return reg.gadget_url_entities(_t(spark, sf_dir).metadata, STANDARD)


def exempt_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities spared as OAuth clients: a gadget URL and a blank current ACS location."""
    t = _t(spark, sf_dir)
    return reg.exempt_entities(t.connections, t.metadata, STANDARD)


def duplicate_metadata_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute keys repeated within one entity revision, which make pivoted fields ambiguous."""
    return reg.duplicate_attribute_keys(_t(spark, sf_dir).metadata)


def current_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute rows of each entity's current revision."""
    t = _t(spark, sf_dir)
    return reg.current_attributes(t.metadata, t.connections)


def select_metadata_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute rows of the contact keys of slots 0 to 2, any revision."""
    return reg.select_attributes(_t(spark, sf_dir).metadata, STANDARD.contact_keys(), STANDARD.ignore_case)


def metadata_value_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The NULL-aware value tests (has value, blank, filled) for every attribute row."""
    return reg.attribute_value_tests(_t(spark, sf_dir).metadata)


# Activity ---------------------------------------------------------------


def last_login_per_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest login and login count per service name, before the run time."""
    return act.last_login_per_name(_t(spark, sf_dir).logins, STANDARD)


def last_login_per_name_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest login and count per service name with no upper bound on the stamp."""
    return act.last_login_per_name(_t(spark, sf_dir).logins, COMPAT)


def inactive_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Service names whose latest login is older than the idle cut-off."""
    return act.inactive_names(act.last_login_per_name(_t(spark, sf_dir).logins, STANDARD), STANDARD)


def future_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logins stamped at or after the run time, per service name; the run ignores them."""
    return act.future_logins(_t(spark, sf_dir).logins, STANDARD)


def entity_last_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each in-scope entity with the last login under its registry name."""
    return cand.entity_last_activity(_t(spark, sf_dir), STANDARD)


def renamed_entity_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logins recorded under an entity's earlier names, which never count for it."""
    t = _t(spark, sf_dir)
    last = act.last_login_per_name(t.logins, STANDARD)
    scope = reg.entity_scope(t.connections, t.revisions, STANDARD)
    return act.renamed_entity_activity(scope, t.revisions, last, STANDARD)


def pending_login_since_notice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each warned, pending entity: its latest login since the notice went out."""
    t = _t(spark, sf_dir)
    pending = led.ledger_state(t.ledger).where((F.col("status") == "pending") & F.col("deadline").isNotNull())
    return act.logins_since_notice(pending, t.connections, t.logins, STANDARD)


def last_activity_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A stored last-login table brought up to date with one month of logins, applied once."""
    t = _t(spark, sf_dir)
    table = LastActivityTable(spark, new_store_root(spark, "last_activity"))
    stored = act.last_login_per_name(t.logins, STANDARD.with_(as_of=MERGE_STORED_AS_OF))
    table.initialise(stored, f"logins before {MERGE_STORED_AS_OF.isoformat()}")
    batch = act.logins_between(t.logins, MERGE_STORED_AS_OF, RUN_AS_OF)
    label = f"logins from {MERGE_STORED_AS_OF.isoformat()} until {RUN_AS_OF.isoformat()}"
    return table.apply_batch(batch, label, STANDARD)


# Candidates -------------------------------------------------------------


def idle_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-scope entities whose last login is more than 180 days old."""
    return cand.idle_entities(_classified(spark, sf_dir))


def seen_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-scope entities with at least one login before the run."""
    return cand.seen_entities(_classified(spark, sf_dir))


def aged_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-scope entities registered more than 60 days before the run."""
    return cand.aged_entities(_classified(spark, sf_dir))


def never_used_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aged in-scope entities without any login before the run."""
    return cand.never_used_entities(_classified(spark, sf_dir))


def flagged_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Idle and never-used entities with their reason, before exemptions."""
    return cand.flagged_entities(_classified(spark, sf_dir))


def expiry_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The entities to warn or remove: flagged and not exempt."""
    return _candidates(_t(spark, sf_dir))


def expiry_candidates_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates under the legacy rules, where logins after the run time count."""
    return _candidates(_t(spark, sf_dir), COMPAT)


def expiry_candidates_case_sensitive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates with every string comparison exact, for clean data."""
    return _candidates(_t(spark, sf_dir), CASE_SENSITIVE)


def expiry_candidates_prod(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates among production-state service providers."""
    return _candidates(_t(spark, sf_dir), PRODUCTION)


def candidate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The candidates' ids, as a table that restricts later steps."""
    return _candidates(_t(spark, sf_dir)).select("entity_id")


def _stored(df: DataFrame, table: str) -> DataFrame:
    """Write a table under the standard run date in a fresh store and read it back."""
    store = RunStore(df.sparkSession, new_store_root(df.sparkSession, table))
    path = store.write(df, STANDARD.today, store.new_attempt(), table)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_sets(spark: SparkSession, sf_dir: str) -> RunSets:
    return run_sets(_t(spark, sf_dir), STANDARD)


def audit_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage's entity ids of one run, for inspection."""
    store = RunStore(spark, new_store_root(spark, "audit"))
    return write_audit(store, STANDARD.today, store.new_attempt(), _run_sets(spark, sf_dir))


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per stage of one run, for monitoring; empty stages count 0."""
    return count_stages(_run_sets(spark, sf_dir).stage_rows())


# Contacts ---------------------------------------------------------------


def candidate_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current-revision attribute rows of the candidates only."""
    t = _t(spark, sf_dir)
    return con.candidate_attributes(t.metadata, _candidates(t))


def contact_slot_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each entity's current contact attributes as one wide row per slot."""
    t = _t(spark, sf_dir)
    return con.current_contact_slots(t.connections, t.metadata, STANDARD)


def valid_contact_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contact slots of technical type with a non-empty e-mail address."""
    t = _t(spark, sf_dir)
    return con.valid_contact_slots(con.current_contact_slots(t.connections, t.metadata, STANDARD), STANDARD)


def first_valid_contact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One contact per entity, taken whole from its lowest qualifying slot."""
    return con.first_valid_contact(valid_contact_slots(spark, sf_dir))


def per_slot_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct qualifying contacts of every slot, for the candidates."""
    t = _t(spark, sf_dir)
    return con.per_slot_contacts(_candidates(t), t.metadata, STANDARD)


def technical_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The technical contact of each candidate, with the details a notice shows."""
    return _contacts(_t(spark, sf_dir))


def contact_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The contact fields a notice needs."""
    return con.project_contact(_contacts(_t(spark, sf_dir)))


def contact_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidate contacts numbered in report order: type, state, display name."""
    return con.contact_report(_contacts(_t(spark, sf_dir)))


def _contactless(t: Tables, p: Policy = STANDARD) -> DataFrame:
    """Candidates without a valid technical contact, with their current revision."""
    classified = run_sets(t, p).classified
    unreachable = classified.where(F.col("reason").isNotNull() & ~F.col("exempt") & ~F.col("listed"))
    return unreachable.select("entity_id", "current_rev", "name", "reason")


def contactless_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates no notice can reach, with their number of contact slots."""
    t = _t(spark, sf_dir)
    unreachable = _contactless(t)
    slots = con.pivot_contact_slots(con.candidate_attributes(t.metadata, unreachable), STANDARD)
    counts = slots.groupBy("entity_id").agg(F.count(F.lit(1)).alias("contact_slots"))
    out = unreachable.join(counts, "entity_id", "left")
    return out.select("entity_id", "name", "reason", F.coalesce("contact_slots", F.lit(0)).alias("contact_slots"))


def fallback_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Other e-mail addresses on record for candidates without a valid technical contact, best first."""
    t = _t(spark, sf_dir)
    return con.fallback_contacts(_contactless(t), t.metadata, STANDARD)


# Ledger -----------------------------------------------------------------


def ledger_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored ledger reduced to one state per entity; removable wins."""
    return led.ledger_state(_t(spark, sf_dir).ledger)


def unnotified_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidate contacts whose entity is not in the ledger yet."""
    t = _t(spark, sf_dir)
    return led.not_yet_notified(_contacts(t), led.ledger_state(t.ledger))


def advance_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One run's ledger transitions, each entity labelled open, carry, promote, release or stay."""
    return _labelled(_t(spark, sf_dir))


def advance_ledger_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ledger transitions under the legacy rules (promotion only on the deadline day)."""
    return _labelled(_t(spark, sf_dir), COMPAT)


def open_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities warned for the first time, with their new deadline."""
    return led.opened(_labelled(_t(spark, sf_dir)))


def carry_pending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pending entities still listed and not yet due; they keep their deadline."""
    return led.carried(_labelled(_t(spark, sf_dir)))


def release_pending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pending entities no longer listed, which leave the ledger."""
    return led.released(_labelled(_t(spark, sf_dir)))


def promote_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pending entities still listed whose deadline has come; they become removable."""
    return led.promoted(_labelled(_t(spark, sf_dir)))


def ledger_transition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many entities took each transition in the run."""
    return led.transition_counts(_labelled(_t(spark, sf_dir)))


def next_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The next ledger, written as a snapshot, read back and checked by row count."""
    ledger = led.next_ledger(_labelled(_t(spark, sf_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        expected = ledger.count()
        stored = _stored(ledger, "ledger")
    finally:
        ledger.unpersist()
    got = stored.count()
    if expected != got:
        raise RuntimeError(f"the stored ledger holds {got} rows, expected {expected}")
    return stored


def ledger_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The next ledger in its JSON document form, written as two maps."""
    rows = led.ledger_export_rows(led.next_ledger(_labelled(_t(spark, sf_dir))))
    folder = f"{new_store_root(spark, 'ledger_export')}/{RUN_AS_OF.date().isoformat()}"
    rows.write.mode("overwrite").parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    write_ledger_documents(stored, folder)
    return stored


def ledger_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ledger rows read from earlier runs' JSON documents; unreadable parts quarantined."""
    docs = scan_table(spark, sf_dir, "ledger_files")
    rows, quarantine = import_ledger_files(docs)
    root = new_store_root(spark, "ledger_import")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    rows.write.mode("overwrite").parquet(f"{root}/ledger")
    return spark.read.parquet(f"{root}/ledger")


def ledger_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current ledger, restored from the newest readable document of each kind."""
    return current_ledger(scan_table(spark, sf_dir, "ledger_files"))


def removable_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities removable after the run, with registry name and last login."""
    t = _t(spark, sf_dir)
    last = act.last_login_per_name(t.logins, STANDARD)
    labelled = _labelled(t, STANDARD, run_sets(t, STANDARD, last))
    return led.removable_report(labelled, t.connections, last, STANDARD)


# Notices ----------------------------------------------------------------


def notice_render(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subject and body of each new warning notice."""
    opened, contacts = _opened_with_contacts(_t(spark, sf_dir))
    return note.render_notices(opened, contacts, STANDARD).select("entity_id", "subject", "body")


def notice_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sender and recipient of each new notice, routed to the service desk."""
    opened, contacts = _opened_with_contacts(_t(spark, sf_dir))
    rendered = note.render_notices(opened, contacts, STANDARD)
    routed = note.route_notices(rendered, STANDARD)
    return routed.select("entity_id", "to_address", "to_name", "from_address", "from_name")


def outbox_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run's outbox: one complete message per newly warned entity."""
    opened, contacts = _opened_with_contacts(_t(spark, sf_dir))
    return _stored(note.build_outbox(opened, contacts, STANDARD), "outbox")


def outbox_contact_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run's outbox addressed to each entity's technical contact."""
    opened, contacts = _opened_with_contacts(_t(spark, sf_dir), CONTACT_ROUTE)
    return _stored(note.build_outbox(opened, contacts, CONTACT_ROUTE), "outbox")


# Whole runs -------------------------------------------------------------


def _store(spark: SparkSession, label: str) -> RunStore:
    return RunStore(spark, new_store_root(spark, label))


def expiry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One complete run: candidates, contacts, ledger, outbox and audit, committed together."""
    return run_expiry(_store(spark, "expiry_run"), _t(spark, sf_dir), STANDARD)


def expiry_run_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One complete run under the legacy rules."""
    return run_expiry(_store(spark, "expiry_run_compat"), _t(spark, sf_dir), COMPAT)


def expiry_run_contact_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One complete run whose notices go to the technical contacts."""
    return run_expiry(_store(spark, "expiry_run_contact_route"), _t(spark, sf_dir), CONTACT_ROUTE)


def expiry_run_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A run stopped after its outbox write, then started again on the same inputs."""
    store = _store(spark, "expiry_run_rerun")
    t = _t(spark, sf_dir)
    stopped = ExpiryRun(store, t, STANDARD)
    try:
        stopped.write_labelled()
        stopped.write_audit()
        stopped.write_outbox()
    finally:
        stopped.release()
    return run_expiry(store, t, STANDARD)


def expiry_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily run replayed for every day of June 2026 and 1 July, ledger carried day to day."""
    store = _store(spark, "expiry_backfill")
    return vectorised_backfill(store, _t(spark, sf_dir), STANDARD, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def historical_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same replay with each day judged by the registry as it was at that day's midnight."""
    t = _t(spark, sf_dir)
    history = scan_table(spark, sf_dir, "connection_history")
    facts = dated_facts(t, history, STANDARD, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    store = _store(spark, "historical_backfill")
    return vectorised_backfill(store, t, STANDARD, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY, facts=facts)


def registry_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The registry written without its removable entities, and what was removed of each."""
    t = _t(spark, sf_dir)
    removable = led.next_ledger(_labelled(t)).where("status = 'removable'").select("entity_id")
    folder = f"{new_store_root(spark, 'registry_cleanup')}/run_date={RUN_AS_OF.date().isoformat()}"
    return remove_from_registry(t, _stored(removable, "removable"), folder)


def idp_expiry_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identity providers with the logins made through them, whether they are unused, and whom to warn."""
    t = _t(spark, sf_dir)
    through = t.with_logins(t.logins.withColumn("spentityid", F.col("idpentityid")))
    slots = con.current_contact_slots(t.connections, t.metadata, PROVIDERS)
    emails = con.first_valid_contact(con.valid_contact_slots(slots, PROVIDERS)).select("entity_id", "email")
    providers = cand.classify(through, PROVIDERS).join(emails, "entity_id", "left")
    return providers.select("entity_id", "name", "created_at", "last_seen", "logins", "reason", "email")


# Ingest and streams -----------------------------------------------------


def login_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The login log landed by day with its declared schema; unusable rows quarantined."""
    root = new_store_root(spark, "login_log_ingest")
    return ingest_login_log(spark, table_path(sf_dir, "login_log"), f"{root}/login_log", f"{root}/quarantine")


def registry_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entity, whether its revision pointer is sound, stored as a registry snapshot."""
    root = new_store_root(spark, "registry_ingest")
    return ingest_registry(spark, sf_dir, f"{root}/run_date={RUN_AS_OF.date().isoformat()}")


def last_activity_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last login per service name kept current from the log read as a stream."""
    root = new_store_root(spark, "last_activity_stream")
    return stream_last_activity(spark, single_file_glob(table_path(sf_dir, "login_log")), root, STANDARD)


def pending_login_since_notice_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pending entities watched on the login stream for a login before their deadline."""
    t = _t(spark, sf_dir)
    pending = led.ledger_state(t.ledger).where((F.col("status") == "pending") & F.col("deadline").isNotNull())
    root = new_store_root(spark, "pending_login_stream")
    source = single_file_glob(table_path(sf_dir, "login_log"))
    return stream_pending_logins(spark, source, root, pending.select("entity_id", "deadline"), t.connections, STANDARD)


# Reports of our own ----------------------------------------------------

UPCOMING_DAYS = 14


def daily_login_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last login and count per service name and login day, before the run."""
    return act.daily_activity(_t(spark, sf_dir).logins, STANDARD)


def upcoming_idle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entities that become candidates within the next notice period unless they log in."""
    soon = act.upcoming_idle(cand.scope_activity(_t(spark, sf_dir), STANDARD), STANDARD, UPCOMING_DAYS)
    return soon.join(exempt_entities(spark, sf_dir), "entity_id", "left_anti")


def unmatched_login_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Service names in the log that match no registered entity."""
    t = _t(spark, sf_dir)
    return act.unmatched_login_names(t.logins, t.connections, STANDARD)


def shared_registry_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry names held by several entities, which then share their logins."""
    return reg.shared_names(_t(spark, sf_dir).connections, STANDARD)


def idp_usage_per_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logins, users and providers per service and identity provider in the idle window."""
    return act.provider_usage(_t(spark, sf_dir).logins, STANDARD)


def metadata_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contact and endpoint attributes changed between each entity's previous and current revision."""
    t = _t(spark, sf_dir)
    return reg.attribute_drift(t.connections, t.metadata)


def release_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Why each pending warning was released: a login, scope, exemption, lost contact or registry."""
    t = _t(spark, sf_dir)
    sets = run_sets(t, STANDARD)
    return led.release_reasons(_labelled(t, STANDARD, sets), sets.classified, t.connections)


# Names, users and settings ---------------------------------------------

IMPACT_STATES = ("testaccepted", "prodaccepted")
IMPACT_IDLE_DAYS = (90, 180, 365)
IMPACT_GRACE_DAYS = (30, 60, 90)


def activity_by_name_holder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each entity's logins under whatever name it held at the time of the login."""
    return holders.activity_by_holder(_t(spark, sf_dir).logins, scan_table(spark, sf_dir, "connection_history"), STANDARD)


def login_name_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry names within two typing errors of each service name that matches none."""
    t = _t(spark, sf_dir)
    return near_names.login_name_suggestions(t.logins, t.connections, STANDARD)


def service_users_by_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logins and distinct users per service over the last 7, 30, 90 and 180 days, from stored daily summaries."""
    daily = _stored(audience.daily_users(_t(spark, sf_dir).logins, STANDARD), "daily_users")
    return audience.users_by_range(daily, STANDARD)


def removal_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which removable entities are still unused, counting both gateways' logins; those that are get stored for removal."""
    t = _t(spark, sf_dir)
    removable = led.next_ledger(_labelled(t)).where("status = 'removable'")
    both = t.with_logins(t.logins.unionByName(scan_table(spark, sf_dir, "gateway_logins")))
    root = new_store_root(spark, "removal_review")
    review.removal_review(removable, both, STANDARD).write.parquet(f"{root}/reviewed")
    reviewed = spark.read.parquet(f"{root}/reviewed")
    reviewed.where("objection IS NULL").select("entity_id", "name").write.parquet(f"{root}/to_remove")
    return reviewed


def policy_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many entities other settings of state, idle days and grace days would flag and warn."""
    return review.policy_impact(_t(spark, sf_dir), STANDARD, IMPACT_STATES, IMPACT_IDLE_DAYS, IMPACT_GRACE_DAYS)
