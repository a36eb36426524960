"""A training corpus from raw documents: filtered, deduplicated, redacted and packed.

Each stage takes the documents its predecessor kept and returns a table; all but
the last return documents with their columns unchanged in name and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep, number_rows, read_table
from dormancy.llm.decontamination import test_overlaps
from dormancy.llm.packing import pack_documents
from dormancy.llm.personal_data import find_personal_data, redacted
from dormancy.llm.simhash import near_duplicates
from dormancy.llm.tokenizing import tokenizer_path
from dormancy.llm.toxicity import train, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, as learned from the ``labels`` table."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, "__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be NULL.
    A NULL id comes after all others; of rows with equal ids, any one stays.
    """
    rows = number_rows(docs, "__row", "numbered-documents")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle=3, radius=3)
    groups = groups.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("__group"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("__group").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    rows = number_rows(docs, "__row", "numbered-documents")
    texts = rows.select(F.col("__row").alias("doc_id"), "text")
    found = test_overlaps(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(found, "__row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    found = find_personal_data(docs, "__spans").withColumn("text", redacted(F.col("text"), F.col("__spans")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each on the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
