"""Landing the login log and registry, and merging login batches into a stored table."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from dormancy.operators.activity import last_login_per_name, logins_between
from dormancy.plans.incremental import LastActivityTable
from dormancy.policy import Policy
from dormancy.sources.ingest import ingest_login_log, ingest_registry
from dormancy.sources.store import new_store_root
from dormancy.sources.tables import load_tables, table_path

P = Policy(as_of=datetime(2026, 7, 1))


def canonical(df):
    return sorted(tuple(r) for r in df.collect())


def test_login_log_lands_by_day_and_quarantines_unusable_rows(spark, data_dir):
    src = table_path(os.path.join(data_dir, "odd"), "login_log")
    root = new_store_root(spark, "test-ingest")
    landed = ingest_login_log(spark, src, f"{root}/log", f"{root}/quarantine")
    raw = spark.read.parquet(src)
    bad = spark.read.parquet(f"{root}/quarantine")
    assert landed.count() + bad.count() == raw.count()
    assert bad.where(F.col("loginstamp").isNotNull() & F.col("spentityid").isNotNull()).count() == 0
    assert landed.where(F.col("login_date") != F.to_date("loginstamp")).count() == 0
    day = landed.where(F.col("login_date") == F.lit("2026-06-01").cast("date"))
    usable_that_day = raw.where(
        (F.to_date("loginstamp") == F.lit("2026-06-01").cast("date")) & F.col("spentityid").isNotNull()
    )
    assert day.count() == usable_that_day.count()
    assert "login_date=2026-06-01" in " ".join(day.inputFiles())


def test_registry_health(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    root = new_store_root(spark, "test-registry")
    health = ingest_registry(spark, folder, f"{root}/health")
    t = load_tables(spark, folder)
    assert health.count() == t.connections.count()
    found = health.where("pointer_found").count()
    assert found == t.connections.join(
        t.revisions.select(F.col("eid").alias("id"), F.col("revision_id").alias("revision_nr")).distinct(),
        ["id", "revision_nr"],
        "left_semi",
    ).count()
    assert health.where("pointer_is_latest AND NOT pointer_found").count() == 0


def test_merged_batches_equal_a_full_scan_and_apply_once(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    june = datetime(2026, 6, 1)
    table = LastActivityTable(spark, new_store_root(spark, "test-merge"))
    table.initialise(last_login_per_name(t.logins, P.with_(as_of=june)), "before june")
    label = "june"
    merged = table.apply_batch(logins_between(t.logins, june, P.as_of), label, P)
    expected = canonical(last_login_per_name(t.logins, P))
    assert canonical(merged) == expected
    again = table.apply_batch(logins_between(t.logins, june, P.as_of), label, P)
    assert canonical(again) == expected


def test_landed_log_prunes_day_folders(spark, data_dir, capsys):
    src = table_path(os.path.join(data_dir, "sf0.001"), "login_log")
    root = new_store_root(spark, "test-prune")
    landed = ingest_login_log(spark, src, f"{root}/log", f"{root}/quarantine")
    raw = spark.read.parquet(src)
    june, july = datetime(2026, 6, 1), datetime(2026, 7, 1)
    assert canonical(logins_between(landed, june, july).drop("login_date")) == canonical(logins_between(raw, june, july))
    assert canonical(last_login_per_name(landed, P)) == canonical(last_login_per_name(raw, P))
    capsys.readouterr()
    logins_between(landed, june, july).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "login_date" in plan.split("PartitionFilters")[1].splitlines()[0]
