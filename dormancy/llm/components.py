"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep

HEAVY = 256


def _with_lowest(links: DataFrame, heavy_links: int) -> DataFrame:
    """Each link with ``low``, the smallest node that its ``a`` is linked to, itself included.

    A node with more than ``heavy_links`` links has them dealt over several
    tasks, each with a copy of the node's ``low``.
    """
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("links"))
    slots = F.ceil(F.col("links") / heavy_links).cast("int")
    # The number of heavy nodes is bounded, as their links add up to all links at most.
    heavy = F.broadcast(low.where(F.col("links") > heavy_links).select("a", slots.alias("slots")))
    slot = F.pmod(F.hash("b"), F.coalesce("slots", F.lit(1))).alias("slot")
    dealt = links.join(heavy, "a", "left").select("a", "b", slot)
    return dealt.join(low.select("a", "low", F.explode(F.sequence(F.lit(0), slots - 1)).alias("slot")), ["a", "slot"])


def _large_star(links: DataFrame, heavy_links: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_lowest(both, heavy_links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame, heavy_links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    found = _with_lowest(links, heavy_links)
    ends = F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))
    return found.select(F.inline(ends)).where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``links`` has two columns of comparable ids, ``a`` and ``b``, in any order;
    repeated links, links of a node to itself and NULL ends are allowed and
    change nothing.  Returns ``node, component`` for every node that is not
    itself the smallest of its component.

    Large-star and small-star steps alternate until the links stop changing,
    which takes a number of rounds that grows with the logarithm of the graph.
    A node with very many links has them dealt over several tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = keep(links.where("a > b").distinct(), "links")
    before = _state(links)
    while before[0]:
        heavy_links = max(HEAVY, before[0] // 1000)
        links = keep(_small_star(_large_star(links, heavy_links), heavy_links), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
