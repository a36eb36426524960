"""Taking removable entities out of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.sources.tables import Tables, table_path


def remove_from_registry(t: Tables, removed: DataFrame, folder: str) -> DataFrame:
    """Write the registry tables without the entities in ``removed`` below a new ``folder``.

    ``removed`` has one ``entity_id`` per row, none twice.  Returns what left
    the registry per entity: its name and its numbers of revisions and
    attribute rows.  All other rows are kept as they are.
    """
    report = removed.select("entity_id")
    counted = {
        "connections": (t.connections, "id", F.min("name").alias("name")),
        "connection_revisions": (t.revisions, "eid", F.count("*").alias("revisions")),
        "entity_metadata": (t.metadata, "eid", F.count("*").alias("metadata_rows")),
    }
    for table, (rows, key, total) in counted.items():
        gone = removed.select(F.col("entity_id").alias(key))
        rows.join(gone, key, "left_anti").select(rows.columns).write.parquet(table_path(folder, table))
        leaving = rows.join(gone, key, "left_semi").groupBy(F.col(key).alias("entity_id")).agg(total)
        report = report.join(leaving, "entity_id", "left")
    return report.fillna(0, ["revisions", "metadata_rows"])
