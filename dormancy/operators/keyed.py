"""Keyed set operations on DataFrames that are unique on a key.

Differences on keys, left-wins unions and id lists are semi and anti
joins: they never fan out and never compare whole rows.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions import ts_lit
from dormancy.sources.store import checkpoint_root


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def exclude_keys(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``; left payload kept."""
    ks = _keys(key)
    return left.join(right.select(*ks), ks, "left_anti")


def restrict_keys(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (an id table, possibly empty)."""
    ks = _keys(key)
    return df.join(keys.select(*ks), ks, "left_semi")


def prefer_left(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keyed union where a key present on both sides keeps the left row.

    Columns missing on one side become NULL.
    """
    ks = _keys(key)
    return left.unionByName(right.join(left.select(*ks), ks, "left_anti"), allowMissingColumns=True)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Column | str, *cols: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value, taken whole.

    Built on ``min`` of a struct whose first field is the order column, so the
    aggregate has a partial (map-side) phase and a hot key is reduced before
    the shuffle.
    """
    ks = _keys(key)
    o = F.col(order) if isinstance(order, str) else order
    payload = [c for c in cols if c not in ks]
    picked = F.min(F.struct(o.alias("__order"), *[F.col(c) for c in payload])).alias("__row")
    out = df.groupBy(*ks).agg(picked)
    return out.select(*ks, *[F.col(f"__row.{c}").alias(c) for c in payload])


def add_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving them into one task.

    The rows are range-partitioned and sorted by ``order`` (which must be a
    total order, e.g. ending in a unique key), tagged with their partition and
    index inside it, and checkpointed so the tags are fixed.  The per-partition
    row counts (one row per partition, a bounded set) give each partition its
    offset.  A global ``row_number()`` window would instead pull every row into
    a single partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("__part", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    out = tagged.join(F.broadcast(offsets.select("__part", "__offset", "__first")), "__part")
    out = out.withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("bigint"))
    return out.drop("__part", "__mid", "__offset", "__first")


def older_than(df: DataFrame, col: str, as_of, days: int) -> DataFrame:
    """Rows whose ``col`` is strictly before ``as_of`` minus ``days`` whole days.

    The time of day is kept; NULL never qualifies.
    """
    return df.where(F.col(col) < ts_lit(as_of - timedelta(days=days)))
