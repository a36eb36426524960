"""Inverted documents: for each term, the documents it occurs in and how often.

A count per term and document would be one row per pair.  Here a row holds a
term's documents out of a whole block of texts, which is small enough to shuffle
by term.  What is then known of a term returns to its documents as a sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormancy.llm.tokenizing import slabs

BLOCK_BYTES = 24 << 20
COLUMNS = "row bigint, term string, places array<smallint>, times array<int>"
Split = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def invert(terms: pa.Array, bounds: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array, pa.DictionaryArray]:
    """Distinct terms, the texts each occurs in and how often, and all terms by number.

    ``terms`` holds the terms of all texts; text ``i`` has those from ``bounds[i]``
    to ``bounds[i + 1]``.
    """
    coded = terms.dictionary_encode()
    place = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) << 15 | place, return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(coded.dictionary) + 1) << 15).astype(np.int32)
    places = pa.ListArray.from_arrays(ends, (pairs & 0x7FFF).astype(np.int16))
    return coded.dictionary, places, pa.ListArray.from_arrays(ends, times.astype(np.int32)), coded


def postings(documents: DataFrame, split: Split, describe: Callable, described: str) -> DataFrame:
    """Rows of terms and rows of documents, told apart by ``term``, which is NULL for a document.

    Reads ``doc_id`` and ``text`` (NULL counts as empty); ``documents`` must be a
    stored table, as rows are numbered in their stored order.  A document's
    ``row`` is its number; a term's ``places`` count from its ``row``.  ``describe`` gets a block's texts, the terms by
    number and the bounds, and returns arrays for the columns ``described``: one
    list for the documents, one for the distinct terms.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("doc_id").cast("bigint"),
    )
    extra = rows.sparkSession.createDataFrame([], described).schema.names
    names = ["row", "term", "places", "times", "doc_id", *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in chain.from_iterable(slabs(batch, 1, BLOCK_BYTES) for batch in batches):
            row, texts, ids = slab.columns
            flat, bounds = split(texts)
            terms, places, times, coded = invert(flat, bounds)
            of_texts, of_terms = describe(texts, coded, bounds)
            none = [pa.nulls(len(row), kind) for kind in (pa.string(), pa.list_(pa.int16()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([row, *none, ids, *of_texts], names)
            first = pa.array(np.full(len(terms), row[0].as_py(), np.int64))
            yield pa.RecordBatch.from_arrays(
                [first, terms, places, times, pa.nulls(len(terms), pa.int64()), *of_terms], names
            )

    return rows.mapInArrow(run, f"{COLUMNS}, doc_id bigint, {described}")


def document_sums(found: DataFrame, carried: tuple[str, ...] = (), **values: Column) -> DataFrame:
    """For each document ``row``, the sums of some values of its terms, times their occurrences.

    Columns named in ``carried`` are taken from the rows of the documents
    themselves, which add nothing to the sums.
    """
    own = F.array(F.struct(F.lit(0).cast("smallint").alias("places"), F.lit(0).alias("times")))
    places = F.coalesce(F.arrays_zip("places", "times"), own)
    each = found.select("row", *carried, F.explode(places).alias("in"), *[v.alias(k) for k, v in values.items()])
    sums = [F.sum(F.col("in.times") * F.coalesce(name, F.lit(0))).alias(name) for name in values]
    row = (F.col("row") + F.col("in.places")).alias("row")
    return each.groupBy(row).agg(*sums, *[F.max(name).alias(name) for name in carried])


def dealt_by_term(found: DataFrame) -> DataFrame:
    """All rows of a term together and in a row; document rows are spread evenly.

    A very common term has a row per block, which would grow with the corpus, so
    its rows are dealt anew for every 256 input partitions.
    """
    slices = F.shiftright("row", 41)
    return found.repartition(F.coalesce("term", F.col("row").cast("string")), slices).sortWithinPartitions("term")
