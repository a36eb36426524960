"""Token counts of documents without tokenizing them one by one.

A byte-level tokenizer first cuts a text into pre-tokens and then each pre-token
into pieces.  So pieces are counted once per distinct pre-token, which meets its
frequencies in all documents in one shuffle, and summed per document.
"""

from __future__ import annotations

import re
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import read_table
from dormancy.llm.postings import dealt_by_term, document_sums, postings
from dormancy.llm.tokenizing import load_tokenizer, tokenizer_path

# The published split pattern of byte-level tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def pre_tokens(text: str, special: re.Pattern | None = None) -> list[str]:
    """The pre-tokens of a text; special strings that the tokenizer knows stay whole."""
    if special is None or not special.search(text):
        return PRE_TOKEN.findall(text)
    parts = special.split(text)
    return list(chain.from_iterable([p] if i % 2 else PRE_TOKEN.findall(p) for i, p in enumerate(parts)))


def special_strings(path: str) -> re.Pattern | None:
    """A pattern for the added tokens of a tokenizer file, longest first."""
    added = sorted((t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()), key=len)
    return re.compile("(" + "|".join(map(re.escape, reversed(added))) + ")") if added else None


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document under a byte-level tokenizer file.

    Reads ``doc_id`` and ``text`` of a stored table.  NULL texts count as empty,
    with no tokens; repeated rows are counted one by one.
    """

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        special = special_strings(tokenizer)
        words = [pa.array(pre_tokens(text.as_py(), special), pa.string()) for text in texts]
        return pa.concat_arrays(words), np.fromiter(accumulate(map(len, words), initial=0), np.int64, len(words) + 1)

    def describe(texts: pa.Array, coded: pa.DictionaryArray, bounds: np.ndarray) -> tuple[list, list]:
        return [pc.binary_length(texts).cast(pa.int64())], [pa.nulls(len(coded.dictionary), pa.int64())]

    @F.pandas_udf("bigint")
    def pieces(terms: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(terms)
        found = load_tokenizer(tokenizer).encode_batch_fast(distinct.tolist(), add_special_tokens=False)
        return pd.Series(np.array([*map(len, found), 0], np.int64)[codes])

    found = dealt_by_term(postings(documents, split, describe, "n_bytes bigint"))
    sums = document_sums(found.withColumn("pieces", pieces("term")), ("doc_id", "n_bytes"), n_tokens=F.col("pieces"))
    return sums.select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
