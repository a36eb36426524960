"""Replays with past registries, and what can be read from committed runs.

All entities, names and logins are made up for the tests.
"""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from registry_builder import Entity, Registry

from dormancy.plans.backfill import vectorised_backfill
from dormancy.plans.cleanup import remove_from_registry
from dormancy.plans.history import dated_facts, ledger_history, reactivated_entities
from dormancy.plans.run import ExpiryRun
from dormancy.policy import Policy
from dormancy.sources.store import RunStore, new_store_root
from dormancy.sources.tables import CONNECTION_HISTORY, catalog_tables, table_path

P = Policy(as_of=datetime(2024, 7, 4), desk_address="desk@example.org", desk_name="Desk")
FIRST, LAST = date(2024, 7, 1), date(2024, 7, 3)
REGISTERED = datetime(2023, 1, 1)


def store(spark) -> RunStore:
    return RunStore(spark, new_store_root(spark, "test-history"))


def test_each_day_is_judged_by_its_own_registry(spark):
    new_name = "https://renamed.example.org"
    renamed = Entity(1, logins=[(datetime(2023, 6, 1), None), (datetime(2024, 6, 30), new_name)])
    t = Registry([renamed, Entity(2), Entity(3)]).tables(spark)
    old, second = renamed.resolved_name(), Entity(2).resolved_name()
    versions = [
        (1, 1, 1, old, REGISTERED, REGISTERED),
        (2, 1, 1, new_name, REGISTERED, datetime(2024, 7, 2, 12)),
        (3, 2, 7, second, REGISTERED, datetime(2024, 7, 2)),  # replaced at the same moment
        (4, 2, 1, second, REGISTERED, datetime(2024, 7, 2)),
        (5, 3, 1, Entity(3).resolved_name(), REGISTERED, datetime(2024, 7, 3, 0, 0, 1)),
    ]
    facts = dated_facts(t, spark.createDataFrame(versions, CONNECTION_HISTORY), P, FIRST, LAST)
    s = store(spark)
    rows = vectorised_backfill(s, t, P, FIRST, LAST, facts=facts).collect()
    assert sorted((r["run_date"].day, r["entity_id"], r["action"]) for r in rows) == [
        (1, 1, "open"), (2, 1, "carry"), (2, 2, "open"), (3, 1, "release"), (3, 2, "carry"),
    ]
    notices = s.read_days("outbox", FIRST, LAST).collect()
    assert sorted((r["run_date"].day, r["entity_id"]) for r in notices) == [(1, 1), (2, 2)]


def test_entities_are_judged_once_per_period_without_changes(spark):
    t = Registry([Entity(1), Entity(2)]).tables(spark)
    saved_later = F.when(F.col("eid") == 2, F.lit(datetime(2024, 7, 2, 12)).cast("timestamp_ntz")).otherwise(F.col("created"))
    t = replace(t, metadata=t.metadata.withColumn("created", saved_later))
    versions = [(i, i, 1, Entity(i).resolved_name(), REGISTERED, REGISTERED) for i in (1, 2)]
    facts = dated_facts(t, spark.createDataFrame(versions, CONNECTION_HISTORY), P, FIRST, LAST)
    scope, contacts = (
        sorted((r["entity_id"], r["held_from"].day, r["held_until"].day) for r in rows.collect())
        for rows in (facts.scope, facts.contacts)
    )
    assert scope == [(1, 1, 3), (2, 1, 2), (2, 3, 3)]
    assert contacts == [(1, 1, 3), (2, 3, 3)]


def test_committed_runs_show_ledgers_and_reactivations(spark):
    back = Entity(1, logins=[(datetime(2023, 6, 1), None), *[(datetime(2024, 7, 2, h), None) for h in (11, 10, 10)]])
    before_notice = Entity(2, logins=[(datetime(2024, 6, 20), None)], ledger=[("pending", date(2024, 7, 10))])
    t = Registry([back, before_notice]).tables(spark)
    s = store(spark)
    vectorised_backfill(s, t, P, FIRST, LAST)
    stopped = ExpiryRun(s, t, P)
    stopped.write_labelled()
    stopped.write_ledger()
    stopped.release()
    last = date(2024, 7, 4)
    ledgers = [tuple(r) for r in ledger_history(s, FIRST, last).collect()]
    assert sorted(ledgers) == [(date(2024, 7, d), 1, "pending", date(2024, 7, 15)) for d in (1, 2)]
    found = [tuple(r) for r in reactivated_entities(s, t, P, FIRST, last).collect()]
    assert found == [(date(2024, 7, 3), 1, date(2024, 7, 15), datetime(2024, 7, 2, 10))]


def test_removed_entities_leave_all_registry_tables(spark):
    t = Registry([Entity(1), Entity(2)]).tables(spark)
    folder = new_store_root(spark, "test-cleanup")
    report = remove_from_registry(t, spark.createDataFrame([(1,), (99,)], "entity_id bigint"), folder).collect()
    assert sorted(map(tuple, report)) == [(1, Entity(1).resolved_name(), 2, 5), (99, None, 0, 0)]
    kept = {name: spark.read.parquet(table_path(folder, name)) for name in ("connections", "entity_metadata")}
    assert [r["id"] for r in kept["connections"].collect()] == [2]
    assert {r["eid"] for r in kept["entity_metadata"].collect()} == {2} and kept["entity_metadata"].count() == 5


def test_catalog_tables_need_every_column(spark, data_dir):
    names = ("connections", "connection_revisions", "login_log", "entity_metadata")
    for name in names:
        source = table_path(f"{data_dir}/sf0.001", name)
        spark.sql(f"CREATE OR REPLACE VIEW default.{name} AS SELECT 1 AS extra, * FROM parquet.`{source}`")
    ledger = spark.createDataFrame([], "entity_id bigint, status string, deadline date")
    assert "extra" not in catalog_tables(spark, "default", "default", ledger).logins.columns
    spark.sql("CREATE OR REPLACE VIEW default.login_log AS SELECT 1 AS loginstamp")
    with pytest.raises(ValueError, match="spentityid"):
        catalog_tables(spark, "default", "default", ledger)
    for name in names:
        spark.sql(f"DROP VIEW default.{name}")
