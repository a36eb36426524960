"""Warning notices: text and addressing for every newly opened ledger entry.

A notice is a row of the outbox table; delivering it is left to whatever
reads the committed outbox.  The ``notice_id`` is a hash of entity id and run
date, so a rerun of the same date produces the same ids.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormancy.functions import ledger_date_text
from dormancy.policy import Policy

OUTBOX_COLUMNS = [
    "notice_id",
    "entity_id",
    "deadline",
    "to_address",
    "to_name",
    "from_address",
    "from_name",
    "subject",
    "body",
]

# Body of a warning notice.  Placeholders: given name, surname, entity name,
# idle days, grace days, notice days, deadline.
NOTICE_TEMPLATE = (
    "Dear %s %s,\n\n"
    "The federation registry lists the connection %s with you as its technical contact.\n"
    "It has either had no login for more than %d days, or it was registered more than\n"
    "%d days ago and has never been used.\n\n"
    "To keep this connection, log in through it within %d days, by %s.\n"
    "Otherwise it will be marked for removal.\n\n"
    "This message was sent automatically; please do not reply to it."
)


def render_notices(opened: DataFrame, contacts: DataFrame, p: Policy) -> DataFrame:
    """Subject and body for each opened entity, from its technical contact.

    NULL names print as nothing.  The body depends only on the contact and
    entity fields and the deadline.  Contacts with ``held_from`` and
    ``held_until`` serve the run dates between.
    """
    rows = opened.join(contacts, "entity_id", "inner")
    if "held_from" in contacts.columns:
        rows = rows.where(F.col("run_date").between(F.col("held_from"), F.col("held_until")))
    body = F.format_string(
        NOTICE_TEMPLATE,
        F.coalesce("given_name", F.lit("")),
        F.coalesce("surname", F.lit("")),
        F.coalesce("entity_name", F.lit("")),
        F.lit(p.idle_days),
        F.lit(p.grace_days),
        F.lit(p.notice_days),
        F.coalesce(ledger_date_text("deadline"), F.lit("")),
    )
    extra = ["run_date"] if "run_date" in rows.columns else []
    return rows.select(
        *extra, "entity_id", F.lit(p.subject).alias("subject"), body.alias("body"), "deadline",
        "email", "given_name", "surname",
    )


def route_notices(rendered: DataFrame, p: Policy) -> DataFrame:
    """Sender from the policy; recipient the service desk, or the contact itself.

    Routed to the contact, the address is the stored e-mail as it is and the
    name is ``given surname`` with NULLs printed as nothing.
    """
    if p.route == "contact":
        to_address = F.col("email")
        to_name = F.concat(F.coalesce("given_name", F.lit("")), F.lit(" "), F.coalesce("surname", F.lit("")))
    else:
        to_address = F.lit(p.desk_address)
        to_name = F.lit(p.desk_name)
    return rendered.select(
        "*",
        to_address.alias("to_address"),
        to_name.alias("to_name"),
        F.lit(p.from_address).alias("from_address"),
        F.lit(p.from_name).alias("from_name"),
    )


def notice_id(entity_id: str, run_date: date | Column):
    """Stable id of the notice for an entity on a run date."""
    day = F.lit(run_date.isoformat()) if isinstance(run_date, date) else run_date.cast("string")
    return F.sha2(F.concat_ws("|", F.col(entity_id).cast("string"), day), 256)


def build_outbox(opened: DataFrame, contacts: DataFrame, p: Policy) -> DataFrame:
    """One complete message row per opened entity.

    When ``opened`` carries a ``run_date`` column (several run days at
    once), ids follow each row's day and the column is kept first.
    """
    routed = route_notices(render_notices(opened, contacts, p), p)
    if "run_date" in routed.columns:
        return routed.withColumn("notice_id", notice_id("entity_id", F.col("run_date"))).select(
            "run_date", *OUTBOX_COLUMNS
        )
    return routed.withColumn("notice_id", notice_id("entity_id", p.today)).select(*OUTBOX_COLUMNS)
