"""Reading declared tables, and runs over registries where nothing is in scope."""

from datetime import date, datetime

import pytest
from registry_builder import Entity, Registry

from dormancy.operators.registry import attribute_drift
from dormancy.plans.run import run_expiry
from dormancy.policy import Policy
from dormancy.sources.store import RunStore, new_store_root
from dormancy.sources.tables import CONNECTIONS, ENTITY_METADATA, EXPIRY_LEDGER, scan_table


def test_a_renamed_column_is_an_error(spark, data_dir):
    root = new_store_root(spark, "renamed")
    log = spark.read.parquet(f"{data_dir}/sf0.001/login_log.parquet")
    log.withColumnRenamed("spentityid", "sp_entity_id").write.parquet(f"{root}/login_log.parquet")
    with pytest.raises(ValueError, match="spentityid"):
        scan_table(spark, root, "login_log")


def test_a_run_with_an_empty_scope_releases_and_stores_an_empty_ledger(spark):
    tables = Registry([Entity(1)]).tables(spark)
    warned = spark.createDataFrame([(1, "pending", date(2024, 7, 9))], EXPIRY_LEDGER)
    tables = type(tables)(tables.connections, tables.revisions.limit(0), tables.logins, tables.metadata, warned)
    store = RunStore(spark, new_store_root(spark, "empty-scope"))
    labelled = run_expiry(store, tables, Policy(as_of=datetime(2024, 7, 1)))
    assert [(r["entity_id"], r["action"]) for r in labelled.collect()] == [(1, "release")]
    assert store.read_committed(date(2024, 7, 1), "ledger").count() == 0


def test_drift_reports_a_null_attribute_that_one_revision_lacks(spark):
    created = datetime(2024, 1, 1)
    heads = spark.createDataFrame([(1, 1, "a", created)], CONNECTIONS)
    rows = [
        (1, 1, 0, "contacts:0:surName", None, created),
        (2, 1, 1, "contacts:0:givenName", "Ann", created),
        (3, 1, 0, "contacts:0:givenName", "Ann", created),
    ]
    drift = attribute_drift(heads, spark.createDataFrame(rows, ENTITY_METADATA)).collect()
    assert [tuple(r) for r in drift] == [(1, 0, 1, "contacts:0:surname", None, None)]
