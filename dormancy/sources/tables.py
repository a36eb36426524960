"""Declared schemas of the registry, login log and ledger tables, and their readers.

Tables are read with an explicit schema, never inferred, so a drifting file
fails loudly instead of changing types under the operators.  Reading is lazy:
Catalyst prunes columns and pushes filters such as ``loginstamp < as_of`` into
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONNECTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("revision_nr", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
    ]
)

CONNECTION_REVISIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("eid", T.LongType()),
        T.StructField("revision_id", T.IntegerType()),
        T.StructField("entityid", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("revision_note", T.StringType()),
    ]
)

LOGIN_LOG = T.StructType(
    [
        T.StructField("loginstamp", T.TimestampNTZType()),
        T.StructField("userid", T.StringType()),
        T.StructField("spentityid", T.StringType()),
        T.StructField("idpentityid", T.StringType()),
        T.StructField("spentityname", T.StringType()),
        T.StructField("idpentityname", T.StringType()),
    ]
)

ENTITY_METADATA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("eid", T.LongType()),
        T.StructField("revision_id", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
    ]
)

EXPIRY_LEDGER = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("deadline", T.DateType()),
    ]
)

CONNECTION_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("eid", T.LongType()),
        T.StructField("revision_nr", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
    ]
)

LEDGER_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "connections": CONNECTIONS,
    "connection_revisions": CONNECTION_REVISIONS,
    "connection_history": CONNECTION_HISTORY,
    "login_log": LOGIN_LOG,
    "gateway_logins": LOGIN_LOG,
    "entity_metadata": ENTITY_METADATA,
    "expiry_ledger": EXPIRY_LEDGER,
    "ledger_files": LEDGER_FILES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema; a declared column that the files lack is an error.

    Spark alone would read such a column as NULL, and a renamed log column would
    then pass for a log without logins.
    """
    _require_columns(spark.read.parquet(path), path, schema)
    return spark.read.schema(schema).parquet(path)


def _require_columns(rows: DataFrame, source: str, schema: T.StructType) -> None:
    stored = {column.lower() for column in rows.columns}
    missing = [column for column in schema.names if column.lower() not in stored]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return read_declared(spark, table_path(root, name), SCHEMAS[name])


@dataclass(frozen=True)
class Tables:
    """The inputs of an expiry run.

    ``connections`` is the registry head (one row per entity, pointing at its
    current revision), ``revisions`` the registry history, ``logins`` the login
    log (the large table), ``metadata`` the key/value attributes per entity and
    revision, and ``ledger`` the stored warning state of the previous run.
    """

    connections: DataFrame
    revisions: DataFrame
    logins: DataFrame
    metadata: DataFrame
    ledger: DataFrame

    def with_logins(self, logins: DataFrame) -> "Tables":
        return Tables(self.connections, self.revisions, logins, self.metadata, self.ledger)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Bundle the five run inputs stored as Parquet under ``root``."""
    return Tables(
        connections=scan_table(spark, root, "connections"),
        revisions=scan_table(spark, root, "connection_revisions"),
        logins=scan_table(spark, root, "login_log"),
        metadata=scan_table(spark, root, "entity_metadata"),
        ledger=scan_table(spark, root, "expiry_ledger"),
    )


def catalog_tables(spark: SparkSession, registry: str, logs: str, ledger: DataFrame) -> Tables:
    """Bundle the run inputs from catalog tables of two databases, with the ledger a run starts from.

    ``registry`` holds ``connections`` and ``connection_revisions``, ``logs``
    holds ``login_log`` and ``entity_metadata``.  A missing table or column is
    an error; other columns and their order don't matter.
    """

    def table(database: str, name: str) -> DataFrame:
        rows, schema = spark.table(f"{database}.{name}"), SCHEMAS[name]
        _require_columns(rows, f"{database}.{name}", schema)
        return rows.select(*[rows[field.name].cast(field.dataType).alias(field.name) for field in schema])

    return Tables(
        connections=table(registry, "connections"),
        revisions=table(registry, "connection_revisions"),
        logins=table(logs, "login_log"),
        metadata=table(logs, "entity_metadata"),
        ledger=ledger,
    )
