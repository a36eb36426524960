"""Registry operators: current revisions, scope, attribute selection and exemptions.

The registry head points each entity at its current revision; the pointer
need not be the highest revision.  Attributes are a long key/value table per
entity and revision, kept long (not a map) because keys may repeat.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions import folded_eq, folded_in, has_value, is_blank, is_filled, ts_lit
from dormancy.operators.keyed import first_per_key
from dormancy.policy import Policy


def current_revisions(connections: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join each entity to the revision row its pointer names.

    When several revision rows repeat an entity and revision number, the one
    with the lowest row id wins.  The revisions are reduced on
    ``(eid, revision_id)`` first (partial aggregation), and the join uses the
    same keys, so that side is shuffled only once.  Entities whose pointer
    names no revision are dropped.
    """
    picked = first_per_key(
        revisions, ["eid", "revision_id"], "id", "entityid", "type", "state", "created"
    )
    head = connections.select(
        F.col("id").alias("eid"),
        F.col("revision_nr").alias("revision_id"),
        F.col("name"),
        F.col("created").alias("created_at"),
    )
    joined = head.join(picked, ["eid", "revision_id"], "inner")
    return joined.select(
        F.col("eid").alias("entity_id"),
        F.col("revision_id").alias("current_rev"),
        "name",
        "created_at",
        F.col("entityid").alias("entity_name"),
        "type",
        "state",
        F.col("created").alias("revision_created"),
    )


def in_scope(df: DataFrame, p: Policy, type_col: str = "type", state_col: str = "state") -> DataFrame:
    """Rows whose type and state equal the policy's, under the case rule."""
    return df.where(
        folded_eq(type_col, p.entity_type, p.ignore_case) & folded_eq(state_col, p.state, p.ignore_case)
    )


def scope_details(connections: DataFrame, revisions: DataFrame, p: Policy) -> DataFrame:
    """In-scope entities with their current revision's name, type and state."""
    cur = in_scope(current_revisions(connections, revisions), p)
    return cur.select("entity_id", "current_rev", "name", "created_at", "entity_name", "type", "state")


def entity_scope(connections: DataFrame, revisions: DataFrame, p: Policy) -> DataFrame:
    """Entities whose current revision has the wanted type and state.

    The scope filter is applied after the pointer join: revisions other than
    the pointed one play no part.
    """
    return scope_details(connections, revisions, p).select("entity_id", "current_rev", "name", "created_at")


def scope_revisions(revisions: DataFrame, p: Policy) -> DataFrame:
    """All revision rows with the wanted type and state, whatever the pointer says."""
    return in_scope(revisions, p).select("id", "eid", "revision_id", "entityid", "type", "state")


def created_before(connections: DataFrame, p: Policy, days: int | None = None) -> DataFrame:
    """Entities registered strictly before ``as_of - days``; NULL never qualifies."""
    cutoff = p.as_of - timedelta(days=p.grace_days if days is None else days)
    return connections.where(F.col("created") < ts_lit(cutoff)).select(
        F.col("id").alias("entity_id"), "name", F.col("created").alias("created_at")
    )


def select_attributes(metadata: DataFrame, keys: Iterable[str], ignore_case: bool) -> DataFrame:
    """Attribute rows whose key equals one of ``keys``: exact matches, no wildcards."""
    return metadata.where(folded_in("key", keys, ignore_case))


def current_attributes(metadata: DataFrame, connections: DataFrame) -> DataFrame:
    """Attribute rows of each entity's current revision (pointer from the head).

    A semi join: the head only filters, it never multiplies rows.  Rows of ids
    absent from the head are dropped.
    """
    heads = connections.select(F.col("id").alias("eid"), F.col("revision_nr").alias("revision_id"))
    return metadata.join(heads, ["eid", "revision_id"], "left_semi").select(*metadata.columns)


def having_attribute(df: DataFrame, metadata: DataFrame, key: str, p: Policy, id_col: str = "eid") -> DataFrame:
    """Rows of ``df`` whose entity has a non-NULL ``key`` attribute in any revision.

    A semi join on the entity id: repeated attribute rows or several
    revisions never multiply the rows of ``df``.
    """
    rows = metadata.where(folded_eq("key", key, p.ignore_case) & has_value("value"))
    return df.join(rows.select(F.col("eid").alias(id_col)), id_col, "left_semi")


def gadget_url_entities(metadata: DataFrame, p: Policy) -> DataFrame:
    """Entities with a non-NULL gadget URL attribute in any revision (empty counts)."""
    rows = metadata.where(folded_eq("key", p.marker_key, p.ignore_case) & has_value("value"))
    return rows.select("eid").distinct()


def exempt_entities(connections: DataFrame, metadata: DataFrame, p: Policy) -> DataFrame:
    """Entities spared as OAuth clients, of any type and state.

    Exempt means a gadget URL in any revision, and an ACS location attribute
    of the current revision whose value is exactly ``''``.  A missing or NULL
    ACS row, or a blank one in another revision only, does not exempt.

    The attribute table is scanned once: only gadget and blank-ACS rows pass
    the filter, they are joined to the head pointer (one row per entity, so
    nothing multiplies), and one aggregate per entity decides.
    """
    gadget = folded_eq("key", p.marker_key, p.ignore_case) & has_value("value")
    blank = folded_eq("key", p.blank_key, p.ignore_case) & (F.col("value") == F.lit(""))
    rows = metadata.where(gadget | blank).select(
        "eid", "revision_id", gadget.alias("__gadget"), blank.alias("__blank")
    )
    heads = connections.select(F.col("id").alias("eid"), F.col("revision_nr").alias("current_rev"))
    tagged = rows.join(heads, "eid", "inner")
    per = tagged.groupBy("eid", "current_rev").agg(
        F.max("__gadget").alias("__has_gadget"),
        F.max(F.col("__blank") & (F.col("revision_id") == F.col("current_rev"))).alias("__blank_now"),
    )
    out = per.where(F.col("__has_gadget") & F.col("__blank_now"))
    return out.select(F.col("eid").alias("entity_id"), "current_rev")


def duplicate_attribute_keys(metadata: DataFrame) -> DataFrame:
    """Attribute keys repeated within one entity revision (keys compared lower-cased).

    ``values_distinct`` counts distinct non-NULL values compared exactly;
    ``has_null`` tells whether some repeated row holds NULL.
    """
    grouped = metadata.groupBy("eid", "revision_id", F.lower("key").alias("key_lower")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("value").alias("values_distinct"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )
    return grouped.where(F.col("rows") > 1)


def attribute_value_tests(metadata: DataFrame) -> DataFrame:
    """The three NULL-aware value tests, per attribute row; never NULL themselves."""
    return metadata.select(
        "id",
        has_value("value").alias("has_value"),
        is_blank("value").alias("is_blank"),
        is_filled("value").alias("is_filled"),
    )


def registry_health(connections: DataFrame, revisions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per entity: revision count, latest revision, and whether its pointer is sound.

    Each side is aggregated on its own key before it meets the head, so no join
    fans out.
    """
    per_entity = revisions.groupBy("eid").agg(
        F.count(F.lit(1)).alias("revisions"), F.max("revision_id").alias("latest_revision")
    )
    pairs = revisions.select("eid", "revision_id").distinct().withColumn("pointer_found", F.lit(True))
    meta_rows = metadata.groupBy("eid", "revision_id").agg(F.count(F.lit(1)).alias("metadata_rows"))
    head = connections.select(F.col("id").alias("eid"), F.col("revision_nr").alias("revision_id"))
    out = (
        head.join(per_entity, "eid", "left")
        .join(pairs, ["eid", "revision_id"], "left")
        .join(meta_rows, ["eid", "revision_id"], "left")
    )
    return out.select(
        F.col("eid").alias("entity_id"),
        F.col("revision_id").alias("revision_nr"),
        F.coalesce("revisions", F.lit(0)).cast("bigint").alias("revisions"),
        F.col("latest_revision"),
        F.coalesce("pointer_found", F.lit(False)).alias("pointer_found"),
        F.coalesce(F.col("revision_id") == F.col("latest_revision"), F.lit(False)).alias("pointer_is_latest"),
        F.coalesce("metadata_rows", F.lit(0)).cast("bigint").alias("metadata_rows"),
    )


def shared_names(connections: DataFrame, p: Policy) -> DataFrame:
    """Registry names held by more than one entity under the case rule.

    Logins match entities by name, so every entity sharing a name is credited
    with the same logins; this report lists such groups.
    """
    key = F.lower("name") if p.ignore_case else F.col("name")
    grouped = connections.groupBy(key.alias("name_key")).agg(
        F.count(F.lit(1)).alias("entities"), F.countDistinct("name").alias("spellings"), F.min("id").alias("first_id")
    )
    return grouped.where(F.col("entities") > 1)


# Key prefixes of the attributes that decide contacts and endpoints.
DRIFT_PREFIXES = ("contacts:", "assertionconsumerservice:", "singlesignonservice:")


def attribute_drift(connections: DataFrame, metadata: DataFrame, prefixes=DRIFT_PREFIXES) -> DataFrame:
    """Attributes whose value differs between an entity's previous and current revision.

    The current revision is the head pointer; the previous one is the highest
    revision below it that has attribute rows.  Keys are compared lower-cased
    and limited to the given prefixes; repeated keys are joined as in the
    contact pivot.  A key present on one side only counts as changed.
    """
    key = F.lower("key")
    prefix_test = None
    for prefix in prefixes:
        t = key.startswith(prefix)
        prefix_test = t if prefix_test is None else prefix_test | t
    heads = connections.select(F.col("id").alias("eid"), F.col("revision_nr").alias("current_rev"))
    pair = (
        metadata.select("eid", "revision_id")
        .distinct()
        .join(heads, "eid", "inner")
        .where(F.col("revision_id") < F.col("current_rev"))
        .groupBy("eid", "current_rev")
        .agg(F.max("revision_id").alias("previous_rev"))
    )
    sides = pair.select("*", F.explode(F.array("previous_rev", "current_rev")).alias("revision_id"))
    rows = metadata.where(prefix_test).select("eid", "revision_id", key.alias("key_lower"), "value")
    listed = "listagg(CASE WHEN revision_id = {} THEN value END, ',') WITHIN GROUP (ORDER BY value)"
    both = (
        rows.join(sides, ["eid", "revision_id"])
        .groupBy("eid", "previous_rev", "current_rev", "key_lower")
        .agg(
            F.expr(listed.format("previous_rev")).alias("previous_value"),
            F.expr(listed.format("current_rev")).alias("current_value"),
            F.countDistinct("revision_id").alias("sides"),
        )
    )
    changed = both.where(~F.col("previous_value").eqNullSafe(F.col("current_value")) | (F.col("sides") == 1))
    return changed.select(
        F.col("eid").alias("entity_id"), "previous_rev", "current_rev", "key_lower", "previous_value", "current_value"
    )
