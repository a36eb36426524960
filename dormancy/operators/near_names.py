"""Names that differ in a few characters: suggestions for misspelt service names.

A known name is cut into pieces.  Each edit changes one of them at most, so of
any ``distance + 1`` pieces one appears unchanged in every name that is at most
``distance`` edits apart, shifted by as many places at most.  Pairs are found by
an equi-join on the pieces that the fewest known names share, since most names
begin and end alike, and only those pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.operators.activity import name_key, unmatched_login_names
from dormancy.policy import Policy


# Pieces of a known name beyond the distance, from which the rarest are chosen.
SPARE_PIECES = 5


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def near_names(names: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of a name and a known name that are 1 to ``distance`` edits apart.

    Both frames have distinct strings in a column ``name``.  An edit inserts,
    deletes or replaces one character.  Returns ``name, known_name, distance``.
    """
    count = distance + 1 + SPARE_PIECES
    pieces = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("piece")

    def piece_of(length: str) -> tuple[Column, Column]:
        start = _piece_start(F.col(length), F.col("piece"), count)
        return start, _piece_start(F.col(length), F.col("piece") + 1, count) - start

    start, size = piece_of("length")
    cut = known.select(F.col("name").alias("known_name"), F.length("name").alias("length"), pieces)
    cut = cut.withColumn("text", F.substring("known_name", start + 1, size))
    shared = cut.groupBy("length", "piece", "text").agg(F.count(F.lit(1)).alias("names"))
    ranked = cut.join(shared, ["length", "piece", "text"]).groupBy("known_name", "length").agg(
        F.sort_array(F.collect_list(F.struct("names", "piece", "text"))).alias("pieces")
    )
    rarest = F.explode(F.slice("pieces", 1, distance + 1)).alias("rare")
    cut = ranked.select("known_name", "length", rarest).select("known_name", "length", "rare.piece", "rare.text")

    lengths = F.sequence(F.greatest(F.length("name") - distance, F.lit(0)), F.length("name") + distance)
    tried = names.select("name", F.explode(lengths).alias("length")).select("*", pieces)
    tried = tried.select("*", F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("shift"))
    at = start + F.col("shift")
    tried = tried.where((at >= 0) & (at + size <= F.length("name")))
    tried = tried.select("name", "length", "piece", F.substring("name", at + 1, size).alias("text"))

    apart = F.levenshtein("name", "known_name", distance)
    pairs = tried.join(cut, ["length", "piece", "text"]).select("name", "known_name", apart.alias("distance"))
    return pairs.where(F.col("distance") > 0).distinct()


def login_name_suggestions(logins: DataFrame, connections: DataFrame, p: Policy, distance: int = 2) -> DataFrame:
    """Registry names that an unmatched service name of the login log may have been meant to be.

    Returns ``name_key, registry_name_key, distance, last_seen, logins``, the last
    two of the unmatched name.
    """
    known = connections.select(name_key("name", p.ignore_case).alias("name")).distinct()
    unmatched = unmatched_login_names(logins, connections, p)
    near = near_names(unmatched.select(F.col("name_key").alias("name")), known, distance)
    near = near.select(F.col("name").alias("name_key"), F.col("known_name").alias("registry_name_key"), "distance")
    return near.join(unmatched, "name_key").select("name_key", "registry_name_key", "distance", "last_seen", "logins")
