"""Logins credited to the entity that held the service name at the time.

A registry name can change hands: entities are renamed, and names are reused.
``connection_history`` dates every such change, so a login can be credited by
its own time instead of by today's names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.operators.activity import counted_logins, name_key
from dormancy.policy import Policy


def name_holdings(history: DataFrame, p: Policy) -> DataFrame:
    """Who held which name when: ``entity_id, name_key, held_from, held_until, latest_key``.

    A version holds up to the entity's next one, the last one (``held_until``
    NULL) holds on.  Of versions with the same start the highest ``id`` counts.
    ``latest_key`` is the entity's name today.
    """
    starts = history.groupBy("eid", "valid_from").agg(F.max_by("name", "id").alias("name"))
    versions = Window.partitionBy("eid").orderBy("valid_from")
    held = starts.select(
        F.col("eid").alias("entity_id"),
        name_key("name", p.ignore_case).alias("name_key"),
        F.col("valid_from").alias("held_from"),
        F.lead("valid_from").over(versions).alias("held_until"),
    )
    latest = F.max_by("name_key", "held_from").over(Window.partitionBy("entity_id"))
    return held.withColumn("latest_key", latest)


def activity_by_holder(logins: DataFrame, history: DataFrame, p: Policy) -> DataFrame:
    """Each entity's last login and number of logins, under whatever name it had at the time.

    Returns ``entity_id, last_seen, logins, earlier_name_logins`` for every entity
    of ``history``; the last counts logins under names it no longer has.  Several
    holders of a name at once all get its logins; logins under a name that nobody
    held are credited to nobody.

    The log is reduced to a row per name and day before it meets the registry.
    Only on days on which a name changed hands are its logins told apart by time.
    """
    held = name_holdings(history, p)
    moments = held.select("name_key", F.explode(F.array("held_from", "held_until")).alias("at"))
    midnight = F.to_date("at").cast("timestamp_ntz")
    turning = moments.where(F.col("at") != midnight).select("name_key", F.to_date("at").alias("day")).distinct()

    key, stamp = name_key("spentityid", p.ignore_case).alias("name_key"), F.col("loginstamp")
    rows = counted_logins(logins, p).select(key, stamp, F.to_date("loginstamp").alias("day"))
    counts = F.max("loginstamp").alias("last_seen"), F.count(F.lit(1)).alias("logins")
    whole = rows.groupBy("name_key", "day").agg(*counts).join(turning, ["name_key", "day"], "left_anti")
    split = rows.join(turning, ["name_key", "day"], "left_semi").groupBy("name_key", stamp.alias("at")).agg(*counts)
    reduced = whole.withColumn("at", F.col("day").cast("timestamp_ntz")).drop("day").unionByName(split)

    during = (F.col("at") >= F.col("held_from")) & (F.col("held_until").isNull() | (F.col("at") < F.col("held_until")))
    credited = reduced.join(held, "name_key").where(during).groupBy("entity_id").agg(
        F.max("last_seen").alias("last_seen"),
        F.sum("logins").alias("logins"),
        F.sum(F.when(F.col("name_key") != F.col("latest_key"), F.col("logins"))).alias("earlier_name_logins"),
    )
    entities = history.select(F.col("eid").alias("entity_id")).distinct().join(credited, "entity_id", "left")
    number = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("logins", "earlier_name_logins")]
    return entities.select("entity_id", "last_seen", *number)
