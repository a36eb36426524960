"""The ledger's JSON document form: import earlier runs' files, export the next ledger.

Earlier runs kept their state in two JSON documents: ``expired.json`` maps
entity id text to a ``dd-mm-yyyy`` deadline, ``remove.json`` maps it to
``""``.  Import reads such documents (one per row of a documents table) with
Spark's JSON functions only; unreadable documents and keys that are not
decimal integers are quarantined with a reason, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormancy.functions import parse_ledger_date
from dormancy.operators.ledger import ledger_state
from dormancy.sources.store import read_text_or_none
from dormancy.sources.tables import LEDGER_FILES

PENDING_FILE = "expired.json"
REMOVAL_FILE = "remove.json"
IMPORT_COLUMNS = ["file_id", "written_at", "entity_id", "status", "raw_value", "deadline"]
OBJECT = T.MapType(T.StringType(), T.StringType())
ARRAY = T.ArrayType(T.StringType())
STRICT = {"allowSingleQuotes": "false"}
# Stand for an escaped backslash and quote while a document is cut at its quotes, and mark numbers turned into strings.
# No readable document holds them, as JSON forbids control characters.
BACKSLASH, QUOTE, NUMBER = "\x01", "\x02", "\\u0003"
QUARANTINE_COLUMNS = ["file_id", "written_at", "file_name", "entity_key", "reason"]


def classify_documents(docs: DataFrame) -> DataFrame:
    """Tag each document with its kind: empty, object, array or invalid.

    NULL content, ``null`` and ``[]`` (white space around allowed) are empty
    maps.  ``json_object_keys`` and ``json_array_length`` return NULL for
    anything that does not start with a complete object or array.  They ignore
    what follows it, so the content must also be the only element when wrapped
    in a list and the only value when wrapped in an object; and the parser that
    reads the entries must accept it.
    """
    text = F.regexp_replace("content", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    alone = F.expr("json_array_length(concat('[', content, ']')) = 1") & F.expr(
        "json_object_keys(concat('{\"d\":', content, '}')) = array('d')"
    )
    parsed_object = F.from_json("content", OBJECT, STRICT).isNotNull()
    parsed_array = F.from_json("content", ARRAY, STRICT).isNotNull()
    kind = (
        F.when(F.col("content").isNull() | text.isin("null", "[]"), F.lit("empty"))
        .when(F.expr("json_object_keys(content)").isNotNull() & alone & parsed_object, F.lit("object"))
        .when(F.expr("json_array_length(content)").isNotNull() & alone & parsed_array, F.lit("array"))
        .otherwise(F.lit("invalid"))
    )
    return docs.withColumn("kind", kind)


def _numbers_as_text(content: Column) -> Column:
    """A JSON document with its numbers as marked strings, since parsing would rewrite ``1.50`` as ``1.5``."""
    plain = F.replace(F.replace(content, F.lit("\\\\"), F.lit(BACKSLASH)), F.lit('\\"'), F.lit(QUOTE))
    # Between the quotes, every second part lies outside of strings.
    number = F.lit(r"-?[0-9][0-9.eE+-]*")
    marked = F.transform(
        F.split(plain, '"'),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, number, F.lit(f'"\\{NUMBER}$0"'))).otherwise(part),
    )
    return F.replace(F.replace(F.array_join(marked, '"'), F.lit(QUOTE), F.lit('\\"')), F.lit(BACKSLASH), F.lit("\\\\"))


def _number_text(value: Column) -> Column:
    """A parsed value with marked numbers as they were written, also those inside nested JSON text."""
    return F.replace(F.regexp_replace(value, r'"\\u0003([^"]*)"', "$1"), F.lit("\x03"), F.lit(""))


def document_entries(docs: DataFrame) -> DataFrame:
    """Every key/value entry of the readable documents, in document order.

    Objects are parsed as ``map<string,string>``: Spark keeps repeated keys
    as separate entries, and non-string values as their JSON text, in which
    numbers stay as they were written.  Arrays
    are read by position: element ``i`` belongs to entity ``i``.
    """
    kinds = classify_documents(docs).withColumn("content", _numbers_as_text(F.col("content")))
    objs = kinds.where(F.col("kind") == "object").select(
        "file_id",
        "written_at",
        "file_name",
        F.posexplode(F.from_json("content", OBJECT, STRICT)).alias(
            "pos", "entity_key", "raw_value"
        ),
    )
    arrs = kinds.where(F.col("kind") == "array").select(
        "file_id",
        "written_at",
        "file_name",
        F.posexplode(F.from_json("content", ARRAY, STRICT)).alias("pos", "raw_value"),
    ).withColumn("entity_key", F.col("pos").cast("string"))
    entries = objs.unionByName(arrs)
    return entries.withColumn("raw_value", F.coalesce(_number_text(F.col("raw_value")), F.lit("null")))


def import_ledger_files(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and quarantine rows from raw ledger documents.

    A repeated key keeps its last occurrence.  ``status`` follows the file:
    ``pending`` for the pending map, ``removable`` for the removal map;
    ``deadline`` is the value read strictly as ``dd-mm-yyyy`` (NULL for the
    removal map or any other text).
    """
    kinds = classify_documents(docs)
    bad_docs = kinds.where(F.col("kind") == "invalid").select(
        "file_id", "written_at", "file_name", F.lit(None).cast("string").alias("entity_key"),
        F.lit("unreadable document").alias("reason"),
    )
    entries = document_entries(docs)
    as_id = F.expr("try_cast(entity_key AS BIGINT)")
    numeric = F.coalesce(F.col("entity_key").rlike(r"^-?[0-9]+$") & as_id.isNotNull(), F.lit(False))
    bad_keys = entries.where(~numeric).select(
        "file_id", "written_at", "file_name", "entity_key", F.lit("key is not a decimal integer").alias("reason")
    ).distinct()
    good = entries.where(numeric).withColumn("entity_id", as_id)
    last = good.groupBy("file_id", "entity_id").agg(
        F.max(F.struct("pos", "written_at", "file_name", "raw_value")).alias("e")
    )
    removal = F.col("e.file_name") == F.lit(REMOVAL_FILE)
    rows = last.select(
        "file_id",
        F.col("e.written_at").alias("written_at"),
        "entity_id",
        F.when(removal, F.lit("removable")).otherwise(F.lit("pending")).alias("status"),
        F.col("e.raw_value").alias("raw_value"),
        F.when(~removal, parse_ledger_date(F.col("e.raw_value"))).alias("deadline"),
    )
    return rows.select(*IMPORT_COLUMNS), bad_docs.unionByName(bad_keys).select(*QUARANTINE_COLUMNS)


def newest_documents(docs: DataFrame) -> DataFrame:
    """The newest readable document of each kind, by time written and then by id.

    An empty map is readable, so it hides older documents.
    """
    known = classify_documents(docs).where(F.col("file_name").isin(PENDING_FILE, REMOVAL_FILE) & (F.col("kind") != "invalid"))
    newest = known.groupBy("file_name").agg(F.max(F.struct("written_at", "file_id", "content")).alias("newest"))
    return newest.select("newest.file_id", "newest.written_at", "file_name", "newest.content")


def current_ledger(docs: DataFrame) -> DataFrame:
    """The ledger that the newest readable documents hold, one row per entity.

    Entities that only older documents hold are absent, so nothing that was
    released comes back.  A run can take the result as its prior ledger.
    """
    rows, _ = import_ledger_files(newest_documents(docs))
    return ledger_state(rows.select("entity_id", "status", "deadline"))


def export_documents(export_rows: DataFrame) -> DataFrame:
    """The two ledger documents as lines of text, one entry per line.

    Input: ``file_name, entity_id, value`` (see ``ledger_export_rows``).
    Output: ``file_name, ord, line``; lines of one file sorted by ``ord``
    form one JSON object.  Both files always get their braces, so an empty
    map is written as ``{}``.  Only the per-file first entry (one row per
    file) is computed apart; the entries stay distributed until written.
    """
    spark = export_rows.sparkSession
    files = spark.createDataFrame([(PENDING_FILE,), (REMOVAL_FILE,)], "file_name string")
    firsts = export_rows.groupBy("file_name").agg(F.min("entity_id").alias("__first"))
    one = F.to_json(F.create_map(F.col("entity_id").cast("string"), F.col("value")))
    entry = F.expr("substring(__one, 2, length(__one) - 2)")
    body = export_rows.withColumn("__one", one).join(F.broadcast(firsts), "file_name").select(
        "file_name",
        F.col("entity_id").alias("ord"),
        F.concat(F.when(F.col("entity_id") == F.col("__first"), F.lit("")).otherwise(F.lit(",")), entry).alias("line"),
    )
    opens = files.select("file_name", F.lit(None).cast("bigint").alias("ord"), F.lit("{").alias("line"))
    closes = files.select("file_name", F.lit(None).cast("bigint").alias("ord"), F.lit("}").alias("line"))
    lines = opens.withColumn("part", F.lit(0)).unionByName(body.withColumn("part", F.lit(1))).unionByName(
        closes.withColumn("part", F.lit(2))
    )
    return lines


def write_ledger_documents(export_rows: DataFrame, folder: str) -> dict[str, str]:
    """Write ``expired.json`` and ``remove.json`` under ``folder``.

    Each document is a folder of text parts, sorted across all tasks; the parts
    in order of name form one JSON object, as ``cat expired.json/part-*`` prints
    it.  A small ledger has a single part.
    """
    lines = export_documents(export_rows)
    paths = {}
    for name in (PENDING_FILE, REMOVAL_FILE):
        path = f"{folder.rstrip('/')}/{name}"
        lines.where(F.col("file_name") == name).orderBy("part", "ord").select("line").write.mode("overwrite").text(path)
        paths[name] = path
    return paths


def read_json_documents(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read JSON ledger files at ``path`` (a file, folder or glob) as a documents table.

    Each file is one document (``wholetext``), so a file holding a JSON map is
    one row; ``file_name`` says which map the files are (``expired.json`` or
    ``remove.json``).  A path matching no file gives an empty table, like a
    missing ledger file.
    """
    docs = read_text_or_none(spark, path)
    if docs is None:
        return spark.createDataFrame([], LEDGER_FILES)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
        F.lit(file_name).alias("file_name"),
        F.col("value").alias("content"),
    )


def read_ledger_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents written by ``write_ledger_documents`` as a documents table."""
    out = None
    for i, name in enumerate((PENDING_FILE, REMOVAL_FILE)):
        parts = spark.read.text(f"{folder.rstrip('/')}/{name}", wholetext=True).select("value", "_metadata.file_name")
        doc = parts.agg(F.expr("listagg(value) WITHIN GROUP (ORDER BY file_name)").alias("content")).select(
            F.lit(i).cast("bigint").alias("file_id"),
            F.lit(None).cast("timestamp_ntz").alias("written_at"),
            F.lit(name).alias("file_name"),
            "content",
        )
        out = doc if out is None else out.unionByName(doc)
    return out
