"""Login-log operators: last login per service name and what hangs off it.

The login log is the one table that grows with traffic rather than with the
registry, so every operator here aggregates it before it meets anything else.
``max`` and ``count`` have a partial phase, so the service that holds a large
share of all logins is reduced inside each scan task before the shuffle.
The time bound ``loginstamp < as_of`` is a plain column predicate and reaches
the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions import date_lit, fold, ts_lit
from dormancy.policy import Policy

LAST_LOGIN_COLUMNS = ["name_key", "last_seen", "logins"]


def name_key(col: str, ignore_case: bool):
    """The grouping key of a service name: lower-cased under the case rule."""
    return fold(col, ignore_case)


def within_days(logins: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """Add day bounds implied by ``start <= loginstamp < end`` when the log has ``login_date``.

    A log landed partitioned by ``login_date`` then skips whole day folders;
    a predicate on ``loginstamp`` alone cannot prune partitions.  Without the
    column the frame is returned unchanged.
    """
    if "login_date" not in logins.columns:
        return logins
    if start is not None:
        logins = logins.where(F.col("login_date") >= date_lit(start.date()))
    if end is not None:
        logins = logins.where(F.col("login_date") <= date_lit(end.date()))
    return logins


def counted_logins(logins: DataFrame, p: Policy, until: datetime | None = None) -> DataFrame:
    """Logins that count for a run: a service name and a stamp before ``as_of``.

    Under ``compat`` there is no upper bound on the stamp.
    """
    rows = logins.where(F.col("spentityid").isNotNull() & F.col("loginstamp").isNotNull())
    bound = p.as_of if until is None else until
    if not p.compat or until is not None:
        rows = within_days(rows, None, bound).where(F.col("loginstamp") < ts_lit(bound))
    return rows


def last_login_per_name(logins: DataFrame, p: Policy) -> DataFrame:
    """Latest login and login count per service name (repeated rows count again)."""
    rows = counted_logins(logins, p)
    return rows.groupBy(name_key("spentityid", p.ignore_case).alias("name_key")).agg(
        F.max("loginstamp").alias("last_seen"), F.count(F.lit(1)).alias("logins")
    )


def daily_activity(logins: DataFrame, p: Policy, until: datetime | None = None) -> DataFrame:
    """Per service name and login day: last login and count.

    A compact roll-up of the log (names x days instead of logins).  Runs dated
    at midnight can derive their last-login table from it without rescanning
    the log, see ``last_login_from_daily``.
    """
    rows = counted_logins(logins, p, until)
    return rows.groupBy(
        name_key("spentityid", p.ignore_case).alias("name_key"), F.to_date("loginstamp").alias("login_date")
    ).agg(F.max("loginstamp").alias("last_seen"), F.count(F.lit(1)).alias("logins"))


def last_login_from_daily(daily: DataFrame, before_day: date) -> DataFrame:
    """The last-login table of a run at ``before_day`` 00:00:00, from a daily roll-up."""
    return (
        daily.where(F.col("login_date") < date_lit(before_day))
        .groupBy("name_key")
        .agg(F.max("last_seen").alias("last_seen"), F.sum("logins").cast("bigint").alias("logins"))
    )


def inactive_names(last: DataFrame, p: Policy) -> DataFrame:
    """Names whose latest counted login is strictly before the idle cutoff."""
    return last.where(F.col("last_seen") < ts_lit(p.idle_cutoff))


def attach_last_activity(scope: DataFrame, last: DataFrame, p: Policy) -> DataFrame:
    """Attach to each entity the last login under its registry name.

    A left join on the folded name: entities without logins keep NULL
    ``last_seen`` and 0 logins.  Both sides are registry-sized (one row per
    entity, one per name), so the planner and AQE may broadcast the smaller
    one from its measured size.
    """
    keyed = scope.withColumn("__key", name_key("name", p.ignore_case))
    out = keyed.join(last.withColumnRenamed("name_key", "__key"), "__key", "left")
    return out.drop("__key").withColumn("logins", F.coalesce("logins", F.lit(0)).cast("bigint"))


def future_logins(logins: DataFrame, p: Policy) -> DataFrame:
    """Logins stamped at or after ``as_of`` per service name."""
    rows = within_days(logins, p.as_of, None).where(
        F.col("spentityid").isNotNull() & (F.col("loginstamp") >= ts_lit(p.as_of))
    )
    return rows.groupBy(name_key("spentityid", p.ignore_case).alias("name_key")).agg(
        F.min("loginstamp").alias("first_at"),
        F.max("loginstamp").alias("last_at"),
        F.count(F.lit(1)).alias("logins"),
    )


def merge_last_activity(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a last-login table with the last-login table of a new batch.

    A name on both sides keeps the later ``last_seen`` and the summed count.
    The merge is a full outer join of two name-sized tables; the log itself is
    only scanned for the batch.
    """
    a = stored.select("name_key", F.col("last_seen").alias("a_seen"), F.col("logins").alias("a_n"))
    b = batch.select("name_key", F.col("last_seen").alias("b_seen"), F.col("logins").alias("b_n"))
    out = a.join(b, "name_key", "full_outer")
    return out.select(
        "name_key",
        F.greatest("a_seen", "b_seen").alias("last_seen"),
        (F.coalesce("a_n", F.lit(0)) + F.coalesce("b_n", F.lit(0))).cast("bigint").alias("logins"),
    )


def logins_between(logins: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Logins with a service name and ``start <= loginstamp < end``, wherever they sit."""
    return within_days(logins, start, end).where(
        F.col("spentityid").isNotNull()
        & (F.col("loginstamp") >= ts_lit(start))
        & (F.col("loginstamp") < ts_lit(end))
    )


def logins_since_notice(
    pending: DataFrame, connections: DataFrame, logins: DataFrame, p: Policy
) -> DataFrame:
    """For each pending ledger entity: its latest login since the notice went out.

    The notice date is the deadline minus the notice period.  The log is
    first rolled up per name and day (partial aggregation absorbs hot
    services); only that roll-up meets the pending entities, on the folded
    registry name, and days before the notice date are dropped.  Since the
    notice date is a day, the day roll-up loses nothing.  The earliest notice
    date of all pending entities (one aggregated value) bounds the scan from
    below, so only the recent part of the log is read.
    """
    base = pending.select(
        "entity_id", "deadline", F.date_sub("deadline", p.notice_days).alias("notice_date")
    )
    earliest = base.agg(F.min("notice_date").alias("d")).collect()[0]["d"]
    if earliest is not None:
        since = datetime.combine(earliest, datetime.min.time())
        logins = within_days(logins, since, None).where(F.col("loginstamp") >= ts_lit(since))
    daily = daily_activity(logins, p.with_(compat=False))
    heads = connections.select(
        F.col("id").alias("entity_id"), name_key("name", p.ignore_case).alias("name_key")
    )
    keyed = base.join(heads, "entity_id", "left")
    hits = keyed.join(daily, "name_key", "inner").where(F.col("login_date") >= F.col("notice_date"))
    latest = hits.groupBy("entity_id").agg(F.max("last_seen").alias("last_login"))
    out = base.join(latest, "entity_id", "left")
    return out.select(
        "entity_id",
        "deadline",
        "notice_date",
        "last_login",
        F.col("last_login").isNotNull().alias("logged_in"),
    )


def renamed_entity_activity(scope: DataFrame, revisions: DataFrame, last: DataFrame, p: Policy) -> DataFrame:
    """Logins recorded under an entity's earlier revision names.

    Such logins never count for the entity, which matches logins on its
    registry name only; this report makes them visible.  ``scope`` holds the
    in-scope entities (``entity_id, name``).  The registry names and the
    earlier names are looked up in the last-login table by one join; a
    window per entity (a handful of names each) carries the registry name's
    login to the earlier-name rows.
    """
    cur = scope.select("entity_id", "name", name_key("name", p.ignore_case).alias("__key"))
    olds = revisions.select(
        F.col("eid").alias("entity_id"), name_key("entityid", p.ignore_case).alias("__old")
    ).distinct()
    pairs = cur.join(olds, "entity_id", "inner").where(F.col("__old") != F.col("__key"))
    keys = cur.select("entity_id", "name", "__key", F.lit(True).alias("__current")).unionByName(
        pairs.select("entity_id", "name", F.col("__old").alias("__key"), F.lit(False).alias("__current"))
    )
    found = keys.join(last.select(F.col("name_key").alias("__key"), "last_seen"), "__key", "left")
    current = F.max(F.when(F.col("__current"), F.col("last_seen"))).over(Window.partitionBy("entity_id"))
    rows = found.withColumn("current_last_seen", current)
    return rows.where(~F.col("__current") & F.col("last_seen").isNotNull()).select(
        "entity_id",
        "name",
        F.col("__key").alias("old_name_key"),
        F.col("last_seen").alias("old_last_seen"),
        "current_last_seen",
    )

def unmatched_login_names(logins: DataFrame, connections: DataFrame, p: Policy) -> DataFrame:
    """Service names in the log (before ``as_of``) that match no registry name.

    Such logins count for no entity: typos, trailing spaces, retired or never
    registered services.  Names are compared under the case rule.

    Spark may move an anti join below the aggregate, where every login would
    be shuffled and sorted.  An outer join stays above it and meets one row per
    name.
    """
    last = last_login_per_name(logins, p)
    names = connections.select(name_key("name", p.ignore_case).alias("name_key")).distinct()
    matched = last.join(names.withColumn("__known", F.lit(True)), "name_key", "left")
    return matched.where(F.col("__known").isNull()).select(*LAST_LOGIN_COLUMNS)


def upcoming_idle(scope_activity: DataFrame, p: Policy, days: int) -> DataFrame:
    """In-scope entities that will cross the idle cutoff within ``days`` days.

    Their latest login lies on or after today's idle cutoff but before the
    cutoff ``days`` days later: without a new login they become candidates.
    ``idle_on`` is the first run day at which they would be idle.
    """
    start = ts_lit(p.idle_cutoff)
    end = ts_lit(p.idle_cutoff + timedelta(days=days))
    rows = scope_activity.where((F.col("last_seen") >= start) & (F.col("last_seen") < end))
    idle_on = F.date_add(F.to_date(F.col("last_seen")), p.idle_days + 1)
    return rows.select("entity_id", "current_rev", "name", "last_seen", idle_on.alias("idle_on"))


def provider_usage(logins: DataFrame, p: Policy) -> DataFrame:
    """Logins per service name and identity provider within the idle window.

    Counts logins from the idle cutoff up to ``as_of``: how many, by how many
    distinct users, and the latest.  ``providers`` is the number of identity
    providers the service saw in the window, so services reachable through
    a single provider stand out.
    """
    rows = within_days(logins, p.idle_cutoff, p.as_of).where(
        F.col("spentityid").isNotNull()
        & (F.col("loginstamp") >= ts_lit(p.idle_cutoff))
        & (F.col("loginstamp") < ts_lit(p.as_of))
    )
    per_pair = rows.groupBy(
        name_key("spentityid", p.ignore_case).alias("name_key"),
        name_key("idpentityid", p.ignore_case).alias("idp_key"),
    ).agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct("userid").alias("users"),
        F.max("loginstamp").alias("last_seen"),
    )
    return per_pair.withColumn("providers", F.count(F.lit(1)).over(Window.partitionBy("name_key")))
