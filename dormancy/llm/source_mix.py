"""Mixing sources to target weights: how often each document is taken so that every source meets its share.

A source that must supply, say, 2.3 times its words gives every document twice
and a sample of them once more.  The cube method draws the sample: inclusion
probabilities move together, along directions that change neither the expected
number of words nor that of documents, until only a few are not 0 or 1.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep, read_table
from dormancy.operators.keyed import add_positions

LARGEST = 64
TINY = 1e-9
TAKEN = "doc_id bigint, size bigint, source_size bigint, target double, whole bigint, number bigint, slots bigint, chance double"


def word_count(text: Column) -> Column:
    """The number of words, runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` with ``target``: the words that each should supply to the mix.

    Reads ``source_size``, in words, and a positive ``weight``.  The targets share
    the sum of all sizes by weight, but none exceeds ``most`` times its source's
    size: what is over goes to the other sources, by weight again.
    """
    limit, share = F.col("source_size") * F.lit(most), F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        full = limit <= share * F.lit(level)
        given, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, share))).first()
        before, level = level, (total - (given or 0)) / free if free else level
    return sources.withColumn("target", F.least(limit, share * F.lit(level)))


def _step(chance: np.ndarray, along: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Probabilities moved along a direction, forth or back, until one is 0 or 1; on average they stay."""
    moved = np.abs(along) > TINY
    p, u = chance[moved], along[moved]
    forth = np.where(u > 0, (1 - p) / u, -p / u).min()
    back = np.where(u > 0, p / u, (p - 1) / u).min()
    chance = chance + along * (forth if rng.random() * (forth + back) < back else -back)
    return np.where(chance < TINY, 0.0, np.where(chance > 1 - TINY, 1.0, chance))


def _settle(size: np.ndarray, chance: np.ndarray, unit: int, rng: np.random.Generator) -> np.ndarray:
    """Move one unit's probability to 0 or 1, with all others making up for it a little."""
    while 0 < chance[unit] < 1:
        free = np.flatnonzero((chance > 0) & (chance < 1))
        totals = np.stack([size[free] / size[free].max(initial=1), np.ones(len(free))])
        if np.ptp(size[free]) == 0:
            totals = totals[1:]
        if len(free) <= len(totals):
            break
        own = (free == unit).astype(float)
        along = own - totals.T @ np.linalg.solve(totals @ totals.T, totals @ own)
        if along[own > 0] < 1e-6:
            break
        chance[free] = _step(chance[free], along, rng)
    return chance


def balanced_choice(size: np.ndarray, chance: np.ndarray, seed: int, land: bool = True) -> np.ndarray:
    """Inclusion probabilities turned into 0 and 1 while sums of sizes and of units stay what was expected.

    The largest units are settled first, against all others.  The rest move three
    at a time, large before small, so at most two units, mostly small ones, stay
    undecided.  With ``land`` these are rounded to the nearest sum of sizes.
    """
    rng = np.random.default_rng(seed)
    size, chance = size.astype(float), chance.copy()
    for unit in np.argsort(-size, kind="stable")[:LARGEST]:
        chance = _settle(size, chance, unit, rng)
    scale = np.frexp(size)[1]
    waiting = [i for i in np.argsort(scale, kind="stable").tolist() if 0 < chance[i] < 1]
    sizes, p, draws = size.tolist(), chance.tolist(), iter(rng.random(len(size) + 3).tolist())
    active: list[int] = []
    while True:
        active = [i for i in active if 0 < p[i] < 1]
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 2:
            break
        a, b = sizes[active[0]], sizes[active[1]]
        c = sizes[active[2]] if len(active) > 2 else None
        along = (1.0, -1.0) if a == b else (c - b, a - c, b - a) if c is not None else None
        if along is None:
            break
        forth = back = float("inf")
        for i, u in zip(active, along):
            if u:
                up, down = (1 - p[i]) / abs(u), p[i] / abs(u)
                forth, back = min(forth, up if u > 0 else down), min(back, down if u > 0 else up)
        step = forth if next(draws) * (forth + back) < back else -back
        for i, u in zip(active, along):
            x = p[i] + step * u
            p[i] = 0.0 if x < TINY else 1.0 if x > 1 - TINY else x
    if land and active:
        ways = [[]]
        for _ in active:
            ways = [[*way, x] for way in ways for x in (0.0, 1.0)]
        best = min(ways, key=lambda way: abs(sum(sizes[i] * (x - p[i]) for i, x in zip(active, way))))
        for i, x in zip(active, best):
            p[i] = x
    return np.array(p)


def mixed_documents(documents: DataFrame, sources: DataFrame, cell_documents: int = 32768) -> DataFrame:
    """How many words a mix takes of each document: ``doc_id, size, source_size, target, taken``.

    ``documents`` has ``doc_id``, ``source`` and ``size``, in words; ``sources`` has
    a row per source with ``source_size``, ``target``, its number of ``documents``
    and a ``number`` of its own.  A document is taken whole, once or several times,
    so ``taken`` is a multiple of its size.  A NULL source is a source like others.

    Large sources are dealt into cells by document.  What the cells leave
    undecided, two documents each at most, is decided together afterwards.  The
    choice depends on ids and sizes alone, so a rerun repeats it.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sources.withColumn("rate", rate).select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.floor("rate").alias("whole"),
        "number",
        F.ceil(F.col("documents") / cell_documents).alias("slots"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
    )
    rows = documents.join(rated, F.col("source").eqNullSafe(F.col("of"))).select([x.split()[0] for x in TAKEN.split(", ")])
    largest, total = sources.agg(F.max("documents"), F.sum("documents")).first()
    slots, level, done = -(-(largest or 0) // cell_documents), 0, []

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["number", "slot", "doc_id", "size"], ignore_index=True)
        chance = cell["chance"].to_numpy(copy=True)
        for (number, slot), at in cell.groupby(["number", "slot"]).indices.items():
            seed = crc32(f"{number} {slot} {level}".encode())
            land = bool(cell["slots"].iloc[at[0]] == 1)
            chance[at] = balanced_choice(cell["size"].to_numpy()[at], chance[at], seed, land)
        cell["chance"] = chance
        return cell.drop(columns=["slot", "cell"])

    while True:
        cells = max(1, -(-(total or 0) // cell_documents))
        slot = F.pmod(F.xxhash64("doc_id", F.lit(level)), "slots")
        dealt = rows.withColumn("slot", slot).withColumn("cell", F.pmod(F.xxhash64("number", "slot"), F.lit(cells)))
        rows = keep(dealt.groupBy("cell").applyInPandas(run, TAKEN), "mixed-documents")
        decided = F.col("chance").isin(0.0, 1.0)
        done.append(rows.where(decided))
        if slots <= 1:
            break
        total, slots, level = 2 * total // cell_documents + 1, -(-2 * slots // cell_documents), level + 1
        rows = rows.where(~decided).withColumn("slots", F.ceil(2 * F.col("slots") / cell_documents))
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    taken = (F.col("size") * (F.col("whole") + F.col("chance").cast("bigint"))).alias("taken")
    return whole.select("doc_id", "size", "source_size", "target", taken)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Mix whole documents so that their sources, in code-point order and NULL last, weigh ``weights`` in turn.

    Reads ``doc_id``, ``source`` and ``text``; see ``source_targets`` and
    ``mixed_documents``.  NULL texts have no words.
    """
    sized = keep(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    numbered = keep(add_positions(sources, [F.col("source").asc_nulls_last()], "number"), "sources")
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    weighted = numbered.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    return mixed_documents(sized, source_targets(weighted, most))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed so that its sources weigh 1, 2, 3 in turn, each taken 3 times at most."""
    return mix_sources(read_table(spark, folder, "documents"))
