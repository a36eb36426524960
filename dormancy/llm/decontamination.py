"""Finding test passages inside training documents, also with some words replaced.

Hashes of word windows usually break at the first replaced word.  Spaced seeds
ignore some positions of their window, each mask others, so that of any twelve
words with up to two replaced at least one mask sees only equal words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep, read_table
from dormancy.llm.tokenizing import numbered_words, slabs

MASKS = ("1101010101", "11001111", "111100101")
# Items too short for the masks above are hashed whole.
WHOLE = ("11111", "111111", "1111111")
OVERLAP = 12
REPLACED = 2
SIEVE_BITS = 24
NOT_WORD = re.compile(r"[\W_]+")
STRETCH = "doc bigint, doc_id bigint, start bigint, words array<int>, seeds array<struct<at: int, seed: bigint>>"


def plain_token(part: str) -> str:
    """A word in lower case, without anything but letters and digits."""
    return NOT_WORD.sub("", part).lower()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash per word of all texts, one after the other, and where each text's begin.

    Parts without letters or digits are no words and leave no gap.
    """
    words, codes, bounds = numbered_words(texts, plain_token)
    hashes = np.fromiter((xxhash.xxh32_intdigest(w) for w in words), np.uint32, len(words))
    real = np.fromiter(map(bool, words), bool, len(words))[codes]
    return hashes[codes][real], np.concatenate([[0], np.cumsum(real)])[bounds]


def seeds(hashes: np.ndarray, mask: int) -> np.ndarray:
    """The hash of the words that a mask sees, for each place where its window fits."""
    bits = (*MASKS, *WHOLE)[mask]
    seen = [i for i, bit in enumerate(bits) if bit == "1"]
    n = max(0, len(hashes) - len(bits) + 1)
    total = np.full(n, mask + 1, np.uint64)
    for i in seen:
        total = (total ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _fitting_masks(n_words: int) -> list[int]:
    """The masks that a test item of so many words is searched with."""
    whole = [len(MASKS) + i for i, mask in enumerate(WHOLE) if len(mask) == n_words]
    return whole or list(range(len(MASKS)))


def _test_seeds(items: DataFrame) -> DataFrame:
    """Each different test text with a number ``item``, its smallest id, its word hashes and the seeds of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1))
            rows = []
            for item_id, item, a, b in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), bounds, bounds[1:]):
                found = [seeds(hashes[a:b], mask).view(np.int64).tolist() for mask in _fitting_masks(b - a)]
                every = [{"at": i, "seed": seed} for one in found for i, seed in enumerate(one)]
                words = hashes[a:b].view(np.int32).tolist()
                rows.append({"item": item, "item_id": item_id, "item_words": words, "item_seeds": every})
            yield pa.RecordBatch.from_pylist(rows, schema)

    seed = pa.struct([("at", pa.int32()), ("seed", pa.int64())])
    ids = [("item", pa.int64()), ("item_id", pa.int64())]
    schema = pa.schema([*ids, ("item_words", pa.list_(pa.int32())), ("item_seeds", pa.list_(seed))])
    texts = items.where("text IS NOT NULL").groupBy("text").agg(F.min(F.col("item_id").cast("bigint")).alias("item_id"))
    return texts.select("item_id", "text", F.monotonically_increasing_id().alias("item")).mapInArrow(
        run, "item bigint, item_id bigint, item_words array<int>, item_seeds array<struct<at: int, seed: bigint>>"
    )


def _sieve(found: DataFrame) -> np.ndarray:
    """A bit set of the test seeds' low and next bits, of the same size for any number of seeds."""
    seed = F.explode("item_seeds.seed")
    low = F.lit((1 << SIEVE_BITS) - 1)
    both = F.array(F.col("seed").bitwiseAND(low), F.shiftrightunsigned("seed", SIEVE_BITS).bitwiseAND(low))
    bits = found.select(seed.alias("seed")).select(F.explode(both).alias("bit"))
    bytes_ = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set")
    )
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    for at, value in bytes_.collect():
        sieve[at] = value
    return np.unpackbits(sieve.view(np.uint8), bitorder="little").astype(bool)


def _stretches(documents: DataFrame, sieve: np.ndarray, masks: list[int], pad: int = 2 * OVERLAP) -> DataFrame:
    """The parts of documents around windows that pass the sieve, with their seeds there."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, low = np.unpackbits(shared.value).astype(bool), np.uint64((1 << SIEVE_BITS) - 1)
        for slab in chain.from_iterable(slabs(batch, 1) for batch in batches):
            hashes, bounds = word_hashes(slab.column(1))
            at, seed = [], []
            for mask in masks:
                own = seeds(hashes, mask)
                passed = np.flatnonzero(bits[own & low])
                passed = passed[bits[(own[passed] >> np.uint64(SIEVE_BITS)) & low]]
                ends = bounds[np.searchsorted(bounds, passed, "right")]
                passed = passed[passed + len((*MASKS, *WHOLE)[mask]) <= ends]
                at.append(passed)
                seed.append(own[passed].view(np.int64))
            at, seed = np.concatenate(at), np.concatenate(seed)
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order]
            text = np.searchsorted(bounds, at, "right") - 1
            new = np.flatnonzero((np.diff(at, prepend=-pad - 1) > pad) | (np.diff(text, prepend=-1) > 0))
            ids, numbers, rows = slab.column(0).to_pylist(), slab.column(2).to_pylist(), []
            for i, j in zip(new.tolist(), [*new[1:].tolist(), len(at)]):
                first, last = bounds[text[i]], bounds[text[i] + 1]
                a, b = max(first, at[i] - pad), min(last, at[j - 1] + pad)
                rows.append(
                    {
                        "doc": numbers[text[i]],
                        "doc_id": ids[text[i]],
                        "start": int(a - first),
                        "words": hashes[a:b].view(np.int32).tolist(),
                        "seeds": [{"at": p, "seed": s} for p, s in zip((at[i:j] - a).tolist(), seed[i:j].tolist())],
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    found = pa.struct([("at", pa.int32()), ("seed", pa.int64())])
    numbers = [(name, pa.int64()) for name in ("doc", "doc_id", "start")]
    schema = pa.schema([*numbers, ("words", pa.list_(pa.int32())), ("seeds", pa.list_(found))])
    rows = documents.where("text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    return rows.withColumn("doc", F.monotonically_increasing_id()).mapInArrow(run, STRETCH)


def equal_run(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Where an item lies in some words at a given shift: first word, number of words, equal ones.

    Covers all windows of ``OVERLAP`` words of which at most ``REPLACED`` differ;
    a shorter item must be there whole, with all words equal.  (0, 0, 0) when
    there is none.
    """
    first, last = max(0, shift), min(len(words), shift + len(item))
    equal = words[first:last] == item[first - shift : last - shift]
    if len(item) < OVERLAP and len(equal) == len(item) and equal.all():
        return first, len(item), len(item)
    if len(equal) < OVERLAP:
        return 0, 0, 0
    total = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(total[OVERLAP:] - total[:-OVERLAP] >= OVERLAP - REPLACED)
    if not len(good):
        return 0, 0, 0
    a, b = int(good[0]), int(good[-1]) + OVERLAP
    return first + a, b - a, int(total[b] - total[a])


def test_overlaps(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a passage of a test item, with at most 2 of 12 words replaced.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    items.  Returns the longest overlap of each pair: ``doc_id, item_id, start`` (in
    words), ``n_words, n_equal``.  Pairs are of document rows, whose ids may repeat or be
    NULL, and of different item texts; equal texts are one item, known by its smallest id.
    Items of 5 to 11 words must be there whole and unchanged.  NULL texts, and items of
    fewer than 5 words, which ordinary sentences hold by chance, overlap nothing.
    """
    found = keep(_test_seeds(items), "test-seeds")
    short = found.where(F.size("item_words").between(len(WHOLE[0]), len(WHOLE[-1])))
    masks = list(range(len(MASKS)))
    for (n_words,) in short.select(F.size("item_words")).distinct().collect():
        masks += _fitting_masks(n_words)
    numbered = _stretches(documents, _sieve(found), masks).withColumn("row", F.monotonically_increasing_id())
    stretches = keep(numbered, "stretches")
    seen = stretches.select("row", F.inline("seeds"))
    tests = found.select("item", F.inline("item_seeds")).withColumnRenamed("at", "place")
    hits = seen.join(tests, "seed").select("row", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
    pairs = hits.join(stretches.select("row", "doc", "doc_id", "start", "words"), "row")
    pairs = pairs.join(found.select("item", "item_id", "item_words"), "item")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in ("words", "item_words", "shift", "start")]
            rows = [
                equal_run(np.array(w.values), np.array(i.values), shift.as_py()) for w, i, shift, _ in zip(*columns)
            ]
            first, size, equal = np.array(rows, np.int64).reshape(-1, 3).T
            values = [pa.array(x) for x in (first + columns[3].to_numpy(), size, equal)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ids), *values], [*ids, "start", "n_words", "n_equal"])

    ids = ["doc", "item", "doc_id", "item_id"]
    checked = pairs.mapInArrow(run, ", ".join(f"{name} bigint" for name in [*ids, "start", "n_words", "n_equal"]))
    best = F.max(F.struct("n_words", "n_equal", (-F.col("start")).alias("start"))).alias("best")
    longest = checked.where("n_words > 0").groupBy(*ids).agg(best)
    return longest.select("doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.n_words", "best.n_equal")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` items inside ``documents``."""
    return test_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
