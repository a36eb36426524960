"""Near-duplicate detection on 64-bit SimHash fingerprints.

A fingerprint holds the majority bit of its document's shingle hashes, so
similar texts differ in few bits.  Fingerprints within a radius are found by
exact comparison of tiles: numpy exclusive-or and bit counts over blocks of
fingerprints, skipping pairs of tiles whose population counts are further apart
than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.components import components
from dormancy.llm.corpus import keep, read_table

SEED = 42
TILE = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    ASCII letters are lower-cased and words are runs of anything but ASCII
    white space.  Shingles count as often as they occur; a text of fewer words
    is one shingle, and one without words (or NULL) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if shingle == 1 or len(words) < shingle:
        shingles = words if shingle == 1 else [b" ".join(words)]
        n = len(shingles)
    else:
        n = len(words) - shingle + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        block = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += block.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print`` of every document, read from ``doc_id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, print bigint")


def _merged(label: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Labels after joining each label in ``p`` with the one beside it in ``q``."""
    while (apart := p != q).any():
        p, q = p[apart], q[apart]
        root = np.arange(len(label))
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (further := root[root] != root).any():
            root = np.where(further, root[root], root)
        label, p, q = root[label], root[p], root[q]
    return label


def link_tiles(prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the position of one that stands for all it is linked to.

    Compares all pairs exactly, tile by tile in order of population count.  Only
    the grouping is kept, never the pairs, so a large set of near copies costs
    no more memory than any other.
    """
    prints = prints.astype(np.uint64)
    weight = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(weight, kind="stable")
    prints, weight, label = prints[order], weight[order], np.arange(len(prints))
    for i in range(0, len(prints), tile):
        a = prints[i : i + tile]
        last = weight[i : i + tile][-1]
        for j in range(i, len(prints), tile):
            if weight[j] - last > radius:
                break
            near = np.bitwise_count(a[:, None] ^ prints[None, j : j + tile]) <= radius
            x, y = np.nonzero(near)
            label = _merged(label, label[x + i], label[y + j])
    out = np.empty(len(prints), np.int64)
    out[order] = order[label]
    return out


def near_links(prints: DataFrame, radius: int = 3, group_rows: int = 4096, task_rows: int = 65536) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within the radius of each other.

    ``prints`` has distinct fingerprints ``print`` with an id ``node``.  Two of
    them within the radius agree in at least one of ``radius + 1`` segments of
    their bits, so it is enough to compare those that share a segment's leading
    bits.  The number of these bits grows with the table, which keeps groups near
    ``group_rows``.  A group above ``task_rows`` is dealt into slots, and each
    pair of slots is compared by a task of its own.
    """
    total = prints.count()
    width = 64 // (radius + 1)
    used = min(width, max(0, (total // group_rows).bit_length()))
    segments = F.array(
        *[
            F.shiftrightunsigned("print", i * width + width - used).bitwiseAND(F.lit((1 << used) - 1).cast("bigint"))
            for i in range(radius + 1)
        ]
    )
    cut = prints.select("node", "print", F.posexplode(segments).alias("segment", "value"))
    sizes = cut.groupBy("segment", "value").agg(F.ceil(F.count("*") / task_rows).alias("slots"))
    cut = cut.join(sizes, ["segment", "value"]).withColumn("slot", F.pmod(F.xxhash64("print"), "slots"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1)))
    cut = cut.withColumn("low", F.least("slot", "other")).withColumn("high", F.greatest("slot", "other"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        stands = link_tiles(group["print"].to_numpy(), radius)
        linked = stands != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[stands[linked]]})

    groups = cut.select("segment", "value", "low", "high", "node", "print").groupBy("segment", "value", "low", "high")
    return groups.applyInPandas(run, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` it is linked to.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits, and links chain.  Returns ``doc_id, print, component_id`` with a row for
    each row of ``documents``.  NULL and empty texts have fingerprint 0 and are
    linked like any others; rows without a ``doc_id`` stand alone, with a NULL
    component.  Equal fingerprints are compared once, whatever their number.
    """
    prints = keep(fingerprints(documents, shingle), "fingerprints")
    known = prints.where("doc_id IS NOT NULL")
    nodes = keep(known.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    reached = components(near_links(nodes, radius))
    named = nodes.join(reached, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(named, "print", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return joined.select("doc_id", "print", component.alias("component_id"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
