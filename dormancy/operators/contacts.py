"""Contact resolution: from key/value attributes to one technical contact per entity.

Contacts are stored as attribute keys ``contacts:<slot>:<field>``.  The pivot
turns them into one wide row per entity and slot; repeated keys are joined
with ``','`` in ascending code-point order (so a doubled ``technical`` reads
``technical,technical`` and no longer qualifies).  All aggregates used here
(``listagg``, ``max``, ``min`` of a struct) have a partial phase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions import folded_eq, folded_in, is_filled
from dormancy.operators.keyed import add_positions, first_per_key
from dormancy.operators.registry import current_attributes, current_revisions, select_attributes
from dormancy.policy import CONTACT_FIELDS, Policy

SLOT_COLUMNS = ["entity_id", "slot", "contact_type", "email", "given_name", "surname", "last_updated"]
CONTACT_COLUMNS = [
    "entity_id",
    "rev",
    "state",
    "type",
    "entity_name",
    "last_updated",
    "display_name",
    "email",
    "contact_type",
    "given_name",
    "surname",
    "slot",
]
# Output column for each contact field, in the order of CONTACT_FIELDS.
FIELD_COLUMNS = dict(zip(CONTACT_FIELDS, ["contact_type", "email", "given_name", "surname"]))


def _agg_joined(col_name: str) -> Column:
    """``listagg(col, ',') WITHIN GROUP (ORDER BY col)`` for a plain column name."""
    return F.expr(f"listagg(`{col_name}`, ',') WITHIN GROUP (ORDER BY `{col_name}`)")


def _tag_contact_rows(attrs: DataFrame, p: Policy) -> DataFrame:
    """Attribute rows of the configured contact keys, tagged with slot and field."""
    rows = select_attributes(attrs, p.contact_keys(), p.ignore_case)
    parts = F.split(F.col("key"), ":")
    field_of = None
    for f in CONTACT_FIELDS:
        test = folded_eq(parts.getItem(2), f, p.ignore_case)
        field_of = F.when(test, F.lit(f)) if field_of is None else field_of.when(test, F.lit(f))
    return rows.select(
        F.col("eid").alias("entity_id"),
        parts.getItem(1).cast("int").alias("slot"),
        field_of.alias("field"),
        "value",
        "created",
    )


def _spread_fields(tagged: DataFrame, outs: dict[str, str], carry: list[str] | None = None) -> DataFrame:
    """One column per field, holding the row's value when the row is that field."""
    cols = [F.when(F.col("field") == F.lit(f), F.col("value")).alias(f"__{out}") for f, out in outs.items()]
    return tagged.select("entity_id", *(carry or []), "slot", "created", *cols)


def pivot_contact_slots(attrs: DataFrame, p: Policy) -> DataFrame:
    """One wide row per entity and contact slot from (current-revision) attribute rows.

    ``last_updated`` is the latest ``created`` among the slot's rows.
    """
    tagged = _spread_fields(_tag_contact_rows(attrs, p), FIELD_COLUMNS)
    aggs = [_agg_joined(f"__{out}").alias(out) for out in FIELD_COLUMNS.values()]
    pivot = tagged.groupBy("entity_id", "slot").agg(*aggs, F.max("created").alias("last_updated"))
    return pivot.select(*SLOT_COLUMNS)


def valid_contact_slots(slots: DataFrame, p: Policy) -> DataFrame:
    """Slots of the wanted contact type with a non-empty e-mail address."""
    return slots.where(folded_eq("contact_type", p.contact_type, p.ignore_case) & is_filled("email"))


def first_valid_contact(valid: DataFrame) -> DataFrame:
    """One contact per entity, taken whole from its lowest qualifying slot."""
    payload = [c for c in SLOT_COLUMNS if c != "entity_id"]
    return first_per_key(valid, "entity_id", "slot", *payload).select(*SLOT_COLUMNS)


def candidate_attributes(metadata: DataFrame, candidates: DataFrame) -> DataFrame:
    """Current-revision attribute rows of the candidates only.

    Candidates carry their current revision, so one semi join on
    ``(eid, revision_id)`` both restricts to candidates and to the current
    revision, before any pivot work is done.
    """
    keys = candidates.select(F.col("entity_id").alias("eid"), F.col("current_rev").alias("revision_id"))
    return metadata.join(keys, ["eid", "revision_id"], "left_semi").select(*metadata.columns)


def _tag_rows(attrs: DataFrame, p: Policy, carry: list[str]) -> DataFrame:
    """Contact-field and display-name rows in one filter, tagged with slot and field.

    The display name goes to pseudo-slot -1 with field ``display``.
    """
    rows = attrs.where(folded_in("key", p.contact_keys() + [p.display_key], p.ignore_case))
    is_display = folded_eq("key", p.display_key, p.ignore_case)
    part = F.split(F.col("key"), ":")
    field = F.when(is_display, F.lit("display"))
    for f in CONTACT_FIELDS:
        field = field.when(folded_eq(part.getItem(2), f, p.ignore_case), F.lit(f))
    slot = F.when(is_display, F.lit(-1)).otherwise(F.expr("try_cast(split_part(key, ':', 2) AS INT)"))
    return rows.select(
        F.col("eid").alias("entity_id"), *carry, slot.alias("slot"), field.alias("field"), "value", "created"
    )


def resolve_contacts(attrs: DataFrame, p: Policy, carry: list[str] | None = None) -> DataFrame:
    """First qualifying contact and display name per entity, in two aggregates.

    Contact rows and display-name rows are pivoted together per entity and
    slot (the display name in slot -1); one more aggregate per entity then
    takes the lowest qualifying slot whole, and the display name.  ``carry``
    names columns that depend on the entity only (its revision details);
    they ride along as grouping keys, which saves a join afterwards.
    Entities without a qualifying slot are dropped.
    """
    carry = list(carry or [])
    outs = dict(FIELD_COLUMNS, display="display_name")
    tagged = _spread_fields(_tag_rows(attrs, p, carry), outs, carry)
    aggs = [_agg_joined(f"__{out}").alias(out) for out in outs.values()]
    pivot = tagged.groupBy("entity_id", *carry, "slot").agg(*aggs, F.max("created").alias("last_updated"))
    valid = (
        (F.col("slot") >= 0)
        & folded_eq("contact_type", p.contact_type, p.ignore_case)
        & is_filled("email")
    )
    payload = [c for c in SLOT_COLUMNS if c != "entity_id"]
    per_entity = pivot.groupBy("entity_id", *carry).agg(
        F.min(F.when(valid, F.struct(*payload))).alias("__c"),
        F.max(F.when(F.col("slot") == -1, F.col("display_name"))).alias("display_name"),
    )
    return per_entity.where(F.col("__c").isNotNull()).select(
        "entity_id", *carry, *[F.col(f"__c.{c}").alias(c) for c in payload], "display_name"
    )


def technical_contacts(
    candidates: DataFrame, connections: DataFrame, revisions: DataFrame, metadata: DataFrame, p: Policy
) -> DataFrame:
    """The technical contact of each candidate, with the details a notice shows.

    Candidates without a qualifying contact are absent.  ``entity_name`` is
    the current revision's name, which may differ from the registry name.
    The attribute rows are joined to the candidates on entity and current
    revision (unique on the candidate side, so rows are never multiplied),
    which both restricts them before the pivot and brings the revision
    details along.
    """
    details = ["entity_name", "type", "state"]
    if not set(details) <= set(candidates.columns):
        cur = current_revisions(connections, revisions).select("entity_id", *details)
        candidates = candidates.select("entity_id", "current_rev").join(cur, "entity_id", "inner")
    keys = candidates.select(
        F.col("entity_id").alias("eid"), F.col("current_rev").alias("revision_id"), *details
    )
    attrs = metadata.join(keys, ["eid", "revision_id"], "inner")
    found = resolve_contacts(attrs, p, carry=["revision_id", *details])
    return found.withColumnRenamed("revision_id", "rev").select(*CONTACT_COLUMNS)


def per_slot_contacts(candidates: DataFrame, metadata: DataFrame, p: Policy) -> DataFrame:
    """Distinct qualifying contacts of every slot for the candidates."""
    attrs = candidate_attributes(metadata, candidates)
    valid = valid_contact_slots(pivot_contact_slots(attrs, p), p)
    return valid.select("entity_id", "slot", "contact_type", "email", "given_name", "surname").distinct()


def project_contact(contacts: DataFrame) -> DataFrame:
    """The fields a notice needs, NULLs kept."""
    return contacts.select("entity_id", "entity_name", "email", "given_name", "surname")


def contact_report(contacts: DataFrame) -> DataFrame:
    """Contacts numbered in report order: type, state, display name, entity id.

    Ascending with NULLs first; positions run 1..n without gaps, assigned
    without pulling the rows into one task.
    """
    order = [F.asc_nulls_first(c) for c in ("type", "state", "display_name", "entity_id")]
    base = contacts.select("entity_id", "type", "state", "display_name", "entity_name", "email")
    ranked = add_positions(base, order)
    return ranked.select("position", "entity_id", "type", "state", "display_name", "entity_name", "email")


def fallback_contacts(entities: DataFrame, metadata: DataFrame, p: Policy) -> DataFrame:
    """E-mail addresses for entities without a valid technical contact, best first.

    Looks at every revision and contact slot.  ``position`` ranks an entity's
    addresses from 1: those of a technical contact first, then the most recent,
    then by text.  Addresses are stripped of spaces around them and lower-cased.
    """
    part, rows = F.split(F.lower("key"), ":"), metadata.join(entities.select(F.col("entity_id").alias("eid")), "eid", "left_semi")
    field = part.getItem(2)
    tagged = rows.where(F.lower("key").rlike("^contacts:[0-9]+:(emailaddress|contacttype)$")).select(
        F.col("eid").alias("entity_id"), "revision_id", part.getItem(1).alias("slot"), F.lower(F.trim("value")).alias("value"), field.alias("field")
    )
    emails = F.collect_set(F.when((F.col("field") == "emailaddress") & (F.col("value") != ""), F.col("value")))
    technical = F.coalesce(F.bool_or((F.col("field") == "contacttype") & (F.col("value") == p.contact_type.lower())), F.lit(False))
    slots = tagged.groupBy("entity_id", "revision_id", "slot").agg(emails.alias("emails"), technical.alias("technical"))
    found = slots.select("entity_id", "revision_id", "technical", F.explode("emails").alias("email"))
    found = found.groupBy("entity_id", "email").agg(
        F.max("revision_id").alias("last_revision"), F.bool_or("technical").alias("technical")
    )
    order = Window.partitionBy("entity_id").orderBy(F.desc("technical"), F.desc("last_revision"), "email")
    return found.select("entity_id", "email", "last_revision", "technical", F.row_number().over(order).alias("position"))


def current_contact_slots(connections: DataFrame, metadata: DataFrame, p: Policy) -> DataFrame:
    """The contact pivot over every entity's current revision (any type and state)."""
    return pivot_contact_slots(current_attributes(metadata, connections), p)

