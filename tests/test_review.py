"""Runs corrected for late logins, on the smallest tables."""

import os
from datetime import date

import pytest

from dormancy.plans.backfill import vectorised_backfill
from dormancy.plans.queries import STANDARD
from dormancy.plans.review import correct_runs
from dormancy.sources.store import RunStore
from dormancy.sources.tables import load_tables, scan_table

FIRST, LAST = date(2026, 6, 1), date(2026, 6, 12)


@pytest.fixture(scope="module")
def replayed(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.001")
    t, late = load_tables(spark, folder), scan_table(spark, folder, "gateway_logins")
    root = tmp_path_factory.mktemp("runs")
    store = RunStore(spark, str(root / "first"))
    vectorised_backfill(store, t, STANDARD, FIRST, LAST)
    return t, late, store, root


def ledger_rows(frame):
    return {(r.run_date, r.entity_id): (r.action, r.status, r.deadline) for r in frame.collect()}


def test_correction_equals_runs_that_knew_all_logins(spark, replayed):
    t, late, store, root = replayed
    found = correct_runs(store, RunStore(spark, str(root / "corrected")), t, late, STANDARD, FIRST, LAST)
    whole = t.with_logins(t.logins.unionByName(late))
    new = ledger_rows(vectorised_backfill(RunStore(spark, str(root / "whole")), whole, STANDARD, FIRST, LAST))
    old, none = ledger_rows(store.read_days("labelled", FIRST, LAST)), (None, None, None)
    changed = {key for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((*key, *old.get(key, none), *new.get(key, none)) for key in changed), key=str
    )


def test_without_late_logins_nothing_changes(spark, replayed):
    t, late, store, root = replayed
    assert correct_runs(store, RunStore(spark, str(root / "same")), t, late.limit(0), STANDARD, FIRST, LAST).count() == 0
