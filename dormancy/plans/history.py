"""Looking back: the registry as it was on past days, and what committed runs decided."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions import date_lit
from dormancy.operators.activity import counted_logins, name_key
from dormancy.operators.ledger import LEDGER_COLUMNS
from dormancy.plans.run import RegistryFacts, registry_facts
from dormancy.policy import Policy
from dormancy.sources.store import RunStore
from dormancy.sources.tables import Tables


def _first_midnight(stamp: str) -> Column:
    """The first day whose midnight is not before a timestamp."""
    day = F.to_date(stamp)
    return F.when(F.col(stamp) > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def dated_facts(t: Tables, history: DataFrame, p: Policy, first: date, last: date) -> RegistryFacts:
    """Registry facts of every day in a range, each from the registry as of that day's midnight.

    ``history`` holds dated versions of the registry head; of versions that
    took effect at the same time the highest ``id`` counts.  Revisions and
    attributes count from the day after they were saved, or from the same day
    if saved at midnight.  An entity's days are split into periods in which
    none of its rows change.  Each entity is treated as a separate one in every
    period, under an id made of its own id and the period, so one pass over the
    registry decides all days, and an entity that never changes is judged once.
    The facts hold from the day ``held_from`` to ``held_until``.
    """
    n = (last - first).days + 1

    def counted(rows: DataFrame, start: Column, end: Column) -> DataFrame:
        """Rows with the numbers of the first and last day on which they count."""
        start, end = F.greatest(start, date_lit(first)), F.least(end, date_lit(last))
        rows = rows.withColumn("__start", F.datediff(start, date_lit(first)))
        return rows.withColumn("__end", F.datediff(end, date_lit(first))).where("__start <= __end")

    versions = Window.partitionBy("eid").orderBy("valid_from", "id")
    heads = history.withColumn("__from", _first_midnight("valid_from"))
    heads = heads.withColumn("__next", F.lead("__from").over(versions)).select(
        F.col("eid").alias("id"), "revision_nr", "name", "created", "__from", "__next"
    )
    heads = counted(heads, F.col("__from"), F.coalesce(F.date_sub("__next", 1), date_lit(last)))
    saved, always = _first_midnight("created"), date_lit(last)
    revisions, metadata = counted(t.revisions, saved, always), counted(t.metadata, saved, always)

    changes = heads.select(F.col("id").alias("__eid"), F.col("__start").alias("__first"))
    for rows in (revisions, metadata):
        changes = changes.unionByName(rows.where("__start > 0").select(F.col("eid").alias("__eid"), F.col("__start").alias("__first")))
    following = F.lead("__first").over(Window.partitionBy("__eid").orderBy("__first"))
    periods = changes.distinct().withColumn("__last", F.coalesce(following - 1, F.lit(n - 1)))

    def by_period(rows: DataFrame, key: str) -> DataFrame:
        held = rows.join(periods, F.col(key) == F.col("__eid")).where("__first BETWEEN __start AND __end")
        marked = (F.col(key) * n + F.col("__first")) * n + F.col("__last")
        return held.withColumn(key, marked).drop("__start", "__end", "__eid", "__first", "__last")

    facts = registry_facts(
        Tables(
            by_period(heads.drop("__from", "__next"), "id"),
            by_period(revisions, "eid"),
            t.logins,
            by_period(metadata, "eid"),
            t.ledger,
        ),
        p,
    )

    def dated(rows: DataFrame) -> DataFrame:
        for name in ("held_until", "held_from"):
            day = F.pmod("entity_id", F.lit(n)).cast("int")
            rows = rows.withColumn(name, F.date_add(date_lit(first), day))
            rows = rows.withColumn("entity_id", F.expr(f"(entity_id - pmod(entity_id, {n})) div {n}"))
        return rows

    return RegistryFacts(dated(facts.scope), dated(facts.exempt), dated(facts.contacts))


def ledger_history(store: RunStore, first: date, last: date) -> DataFrame:
    """The ledger that each committed run stored: one row per run date and entity."""
    return store.read_days("ledger", first, last).select("run_date", *LEDGER_COLUMNS)


def reactivated_entities(store: RunStore, t: Tables, p: Policy, first: date, last: date) -> DataFrame:
    """Entities that committed runs released because of a login after their notice.

    They would have been warned again without the logins since the notice:
    in scope, not exempt, with a contact, and idle or never used until then.
    ``login_at`` is the earliest login since the notice that is recent enough
    to count as activity.  Logins are reduced per name and day before they meet
    the released entities.
    """
    released = (
        store.read_days("labelled", first, last)
        .where((F.col("action") == "release") & F.col("prior_deadline").isNotNull())
        .select("run_date", "entity_id", F.col("prior_deadline").alias("deadline"))
    )
    facts = registry_facts(t, p)
    warnable = facts.scope.join(facts.exempt, "entity_id", "left_anti").join(facts.contacts, "entity_id", "left_semi")
    named = warnable.select("entity_id", "created_at", name_key("name", p.ignore_case).alias("name_key"))
    until = p.with_(as_of=datetime.combine(last, datetime.min.time()), compat=False)
    daily = (
        counted_logins(t.logins, until)
        .groupBy(name_key("spentityid", p.ignore_case).alias("name_key"), F.to_date("loginstamp").alias("day"))
        .agg(F.min("loginstamp").alias("first_login"))
    )
    notice = F.date_sub("deadline", p.notice_days)
    active_from = F.date_sub("run_date", p.idle_days)
    seen = released.join(named, "entity_id").join(daily, "name_key").where(F.col("day") < F.col("run_date"))
    decided = seen.groupBy("run_date", "entity_id", "deadline", "created_at").agg(
        F.max(F.when(F.col("day") < notice, F.col("day"))).alias("before"),
        F.min(F.when(F.col("day") >= F.greatest(notice, active_from), F.col("first_login"))).alias("login_at"),
    )
    aged = F.col("created_at") < F.date_sub("run_date", p.grace_days).cast("timestamp_ntz")
    listed = F.when(F.col("before").isNull(), aged).otherwise(F.col("before") < active_from)
    return decided.where(listed & F.col("login_at").isNotNull()).select("run_date", "entity_id", "deadline", "login_at")
