"""Ledger state and its transitions between runs.

The ledger follows each warned entity: ``pending`` with a deadline after a
notice, then either released (it is no longer listed, for whatever reason) or
``removable`` once the deadline has passed.  Removable is permanent.  A run
applies all transitions at once with one full outer join of the prior ledger
and the run's listed entities (those with a technical contact), labelling
each row ``open``, ``carry``, ``promote``, ``release`` or ``stay``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions import date_lit, ledger_date_text
from dormancy.operators.activity import name_key
from dormancy.policy import Policy

LEDGER_COLUMNS = ["entity_id", "status", "deadline"]
LABELLED_COLUMNS = ["entity_id", "prior_status", "prior_deadline", "listed", "action", "status", "deadline"]
ACTIONS = ["open", "carry", "promote", "release", "stay"]


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One state per entity: removable wins, else pending with its earliest deadline.

    Rows whose status is neither ``pending`` nor ``removable`` (compared
    exactly) are ignored; repeated rows change nothing.
    """
    rows = ledger.where(F.col("status").isin("pending", "removable"))
    per = rows.groupBy("entity_id").agg(
        F.max((F.col("status") == "removable").cast("int")).alias("__removable"),
        F.min(F.when(F.col("status") == "pending", F.col("deadline"))).alias("__deadline"),
    )
    removable = F.col("__removable") == 1
    return per.select(
        "entity_id",
        F.when(removable, F.lit("removable")).otherwise(F.lit("pending")).alias("status"),
        F.when(~removable, F.col("__deadline")).alias("deadline"),
    )


def not_yet_notified(contacts: DataFrame, prior: DataFrame) -> DataFrame:
    """Contacts whose entity is in no ledger state, pending or removable."""
    return contacts.join(prior.select("entity_id"), "entity_id", "left_anti")


def advance_ledger(prior: DataFrame, listed: DataFrame, p: Policy) -> DataFrame:
    """Apply one run's transitions to the prior ledger state.

    ``prior`` is unique on ``entity_id`` (see ``ledger_state``), ``listed``
    holds the ids of this run's contacts.  Default rules: removable stays;
    a new listed entity opens with deadline run day + notice period; a
    pending listed entity is promoted when its deadline is on or before the
    run day, otherwise carried with its deadline; a pending entity no longer
    listed is released.  Under ``compat`` a pending entity is promoted only
    when its deadline equals the run day, whether listed or not, and an
    overdue listed one is carried.
    """
    today = date_lit(p.today)
    a = prior.select(
        "entity_id", F.col("status").alias("prior_status"), F.col("deadline").alias("prior_deadline")
    )
    b = listed.select("entity_id").distinct().withColumn("__listed", F.lit(True))
    j = a.join(b, "entity_id", "full_outer")
    is_listed = F.coalesce(F.col("__listed"), F.lit(False))
    pending = F.col("prior_status") == F.lit("pending")
    if p.compat:
        due = F.coalesce(F.col("prior_deadline") == today, F.lit(False))
        action = (
            F.when(F.col("prior_status") == "removable", F.lit("stay"))
            .when(F.col("prior_status").isNull(), F.lit("open"))
            .when(pending & due, F.lit("promote"))
            .when(pending & is_listed, F.lit("carry"))
            .otherwise(F.lit("release"))
        )
    else:
        due = F.coalesce(F.col("prior_deadline") <= today, F.lit(False))
        action = (
            F.when(F.col("prior_status") == "removable", F.lit("stay"))
            .when(F.col("prior_status").isNull(), F.lit("open"))
            .when(pending & is_listed & due, F.lit("promote"))
            .when(pending & is_listed, F.lit("carry"))
            .otherwise(F.lit("release"))
        )
    labelled = j.withColumn("listed", is_listed).withColumn("action", action)
    act = F.col("action")
    status = (
        F.when(act.isin("stay", "promote"), F.lit("removable"))
        .when(act.isin("open", "carry"), F.lit("pending"))
        .otherwise(F.lit(None).cast("string"))
    )
    deadline = (
        F.when(act == "open", date_lit(p.new_deadline))
        .when(act == "carry", F.col("prior_deadline"))
        .otherwise(F.lit(None).cast("date"))
    )
    return labelled.withColumn("status", status).withColumn("deadline", deadline).select(*LABELLED_COLUMNS)


def next_ledger(labelled: DataFrame) -> DataFrame:
    """The ledger stored for the next run: every row except releases."""
    return labelled.where(F.col("status").isNotNull()).select(*LEDGER_COLUMNS)


def opened(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("action") == "open").select("entity_id", "deadline")


def carried(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("action") == "carry").select("entity_id", "deadline")


def released(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("action") == "release").select("entity_id", "prior_deadline")


def promoted(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("action") == "promote").select("entity_id", "prior_deadline")


def transition_counts(labelled: DataFrame) -> DataFrame:
    """Rows per action, all five actions present (0 when nobody took one)."""
    spark = labelled.sparkSession
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counts = labelled.groupBy("action").agg(F.count(F.lit(1)).alias("entities"))
    out = actions.join(counts, "action", "left")
    return out.select("action", F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"))


def ledger_export_rows(ledger: DataFrame) -> DataFrame:
    """The ledger in its file form: which file each entity goes to, and its text value.

    Pending rows go to ``expired.json`` with the deadline as ``dd-mm-yyyy``;
    removable rows go to ``remove.json`` with ``''``.
    """
    pending = F.col("status") == "pending"
    return ledger.select(
        F.when(pending, F.lit("expired.json")).otherwise(F.lit("remove.json")).alias("file_name"),
        "entity_id",
        F.when(pending, F.coalesce(ledger_date_text("deadline"), F.lit(""))).otherwise(F.lit("")).alias("value"),
    )


def removable_report(labelled: DataFrame, connections: DataFrame, last: DataFrame, p: Policy) -> DataFrame:
    """Entities removable after the run, with their registry name and last login."""
    rem = labelled.where(F.col("status") == "removable").select(
        "entity_id", (F.col("action") == "promote").alias("newly_removable")
    )
    heads = connections.select(
        F.col("id").alias("entity_id"), "name", name_key("name", p.ignore_case).alias("name_key")
    )
    out = rem.join(heads, "entity_id", "left").join(last.select("name_key", "last_seen"), "name_key", "left")
    return out.select("entity_id", "name", "newly_removable", "last_seen")


def release_reasons(labelled: DataFrame, classified: DataFrame, connections: DataFrame) -> DataFrame:
    """Why each released entity left the ledger.

    ``classified`` is the run's classified frame (with its ``listed`` flag).
    Reasons, first match wins: ``not registered`` (id absent from the
    registry), ``out of scope`` (current revision of another type or state),
    ``not yet aged`` (never used, but registered too recently or at an unknown
    time), ``logged in`` (no longer idle; ``last_seen`` shows the login), ``exempt``, ``no contact`` (still a candidate, but no
    qualifying technical contact).
    """
    rel = labelled.where(F.col("action") == "release").select("entity_id", "prior_deadline")
    heads = connections.select(F.col("id").alias("entity_id"), F.lit(True).alias("__registered"))
    facts = classified.select(
        "entity_id", F.lit(True).alias("__scope"), "reason", "exempt", "listed", "last_seen"
    )
    out = rel.join(heads, "entity_id", "left").join(facts, "entity_id", "left")
    why = (
        F.when(F.col("__registered").isNull(), F.lit("not registered"))
        .when(F.col("__scope").isNull(), F.lit("out of scope"))
        .when(F.col("reason").isNull() & F.col("last_seen").isNull(), F.lit("not yet aged"))
        .when(F.col("reason").isNull(), F.lit("logged in"))
        .when(F.col("exempt"), F.lit("exempt"))
        .otherwise(F.lit("no contact"))
    )
    return out.select("entity_id", "prior_deadline", why.alias("release_reason"), "last_seen")
