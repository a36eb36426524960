"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized, cut only where they are longer than a sequence, and
packed by bin completion: the largest piece left opens a sequence, and a
branch-and-bound search looks for the filling that wastes least.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep, read_table
from dormancy.llm.tokenizing import slabs, tokenizer_path, word_encoder

END = np.array([0], "<u4")
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Each document's tokens and end id 0, cut into pieces of at most ``capacity``.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32``.  A NULL
    or empty text is one piece that holds the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        schema = pa.schema([(x.split()[0], pa.int32() if x.endswith(" int") else pa.int64()) for x in PIECES.split(", ")])
        for slab in chain.from_iterable(slabs(batch, 1) for batch in batches):
            rows = []
            for doc, tokens in zip(slab.column(0).to_pylist(), encoder.encode(slab.column(1))):
                tokens = np.append(tokens, END)
                for piece, at in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[at : at + capacity]
                    rows.append((doc, piece, at, len(part), crc32(part)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, PIECES)


def best_filling(left: np.ndarray, space: int, nodes: int = 2000) -> list[int]:
    """Lengths, largest first, that fill ``space`` with the least waste.

    ``left[n]`` pieces of length ``n`` are available.  The incumbent is the
    best-fit filling, which keeps taking the largest piece that fits.  The
    search enumerates fillings from large pieces to small, so one that splits a
    piece of an earlier filling into smaller ones is dominated and never
    replaces it; it leaves a branch when all pieces still allowed could not beat
    the incumbent's waste.  After ``nodes`` steps the incumbent stands.
    """
    sizes = np.flatnonzero(left[: space + 1])[::-1].tolist()
    mass = np.cumsum(np.arange(space + 1) * left[: space + 1]).tolist()
    count = {size: int(left[size]) for size in sizes}
    best, waste, room = [], space, space
    for size in sizes:
        take = min(count[size], room // size)
        best += [size] * take
        room -= take * size
    waste = room
    chosen: list[int] = []
    steps = 0

    def search(at: int, room: int) -> None:
        nonlocal best, waste, steps
        if room < waste:
            best, waste = chosen.copy(), room
        if count.get(room) and at < len(sizes) and room <= sizes[at]:
            best, waste = [*chosen, room], 0
        for i in range(at, len(sizes)):
            size = sizes[i]
            if not waste or steps >= nodes or room - mass[size] >= waste:
                return
            if size <= room and count[size]:
                steps += 1
                count[size] -= 1
                chosen.append(size)
                search(i, room - size)
                chosen.pop()
                count[size] += 1

    search(0, space)
    return best


def _plan(lengths: np.ndarray, capacity: int, filling) -> list[tuple[list[int], int]]:
    """Fillings with the number of sequences that use each, for pieces of these lengths."""
    left = np.bincount(lengths, minlength=capacity + 1)
    plan = []
    for largest in range(capacity, 0, -1):
        while left[largest]:
            left[largest] -= 1
            pattern = [largest, *filling(left, capacity - largest)]
            left[largest] += 1
            need = np.bincount(pattern, minlength=capacity + 1)
            used = need > 0
            times = int((left[used] // need[used]).min())
            left -= times * need
            plan.append((pattern, times))
    return plan


def pack(lengths: np.ndarray, capacity: int, nodes: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the place in it of each piece, given the pieces' lengths.

    Pieces of one length are interchangeable, so sequences are planned on the
    counts per length and a filling is used as often as the counts allow.  Of
    this plan and the plain best-fit one, the one with fewer sequences is taken.
    """
    plan = _plan(lengths, capacity, lambda left, space: best_filling(left, space, nodes))
    if sum(times for _, times in plan) * capacity >= lengths.sum() + capacity:
        plain = _plan(lengths, capacity, lambda left, space: best_filling(left, space, 0))
        plan = min(plan, plain, key=lambda p: sum(times for _, times in p))
    waiting = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[waiting], np.arange(capacity + 2)).tolist()
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    first = 0
    for pattern, times in plan:
        place = 0
        for length in pattern:
            taken = waiting[next_of[length] : next_of[length] + times]
            next_of[length] += times
            sequence[taken], offset[taken] = np.arange(first, first + times), place
            place += length
        first += times
    return sequence, offset


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, cell_pieces: int = 65536, nodes: int = 2000
) -> DataFrame:
    """Pack every document, read from ``doc_id`` and ``text``, into sequences of ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32`` and its
    place, ``sequence_id`` and ``offset``.  Repeated documents are packed as
    often as they occur.

    Pieces are dealt evenly into cells of about ``cell_pieces``, each packed by
    one task.  A cell wastes at most about one sequence more than a joint
    packing would, one in some ten thousand.  The search for the best filling of
    a sequence takes at most ``nodes`` steps; more may save a few sequences and
    never change which pieces are packed.
    """
    pieces = keep(
        token_pieces(documents, tokenizer, capacity).withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    cells = max(1, round(pieces.count() / cell_pieces))

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("row", ignore_index=True)
        sequence, cell["offset"] = pack(cell["length"].to_numpy(), capacity, nodes)
        cell["sequence_id"] = sequence * cells + cell["cell"]
        return cell.drop(columns=["row", "cell"])

    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(cells)).cast("bigint"))
    return dealt.groupBy("cell").applyInPandas(run, f"{PIECES}, offset bigint, sequence_id bigint").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), 2048)
