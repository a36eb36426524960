"""Laws of the candidate set and the ledger, checked on the small tables."""

import os
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dormancy.functions import folded_eq
from dormancy.operators.registry import exempt_entities, having_attribute
from dormancy.operators.candidates import classify, expiry_candidates, unfused_candidates
from dormancy.operators.contacts import technical_contacts
from dormancy.operators.ledger import advance_ledger, ledger_state, next_ledger
from dormancy.policy import Policy
from dormancy.sources.tables import load_tables

P = Policy(as_of=datetime(2026, 7, 1))


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def ids(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeats_order_and_future_logins_change_nothing(tables):
    base = ids(expiry_candidates(classify(tables, P)))
    at_run = tables.logins.withColumn("loginstamp", F.expr("TIMESTAMP_NTZ '2026-07-01 00:00:00'"))
    later = tables.logins.withColumn("loginstamp", F.expr("TIMESTAMP_NTZ '2026-07-02 12:00:00'"))
    noisy = tables.logins.unionByName(tables.logins).unionByName(at_run).unionByName(later).orderBy(F.rand(7))
    assert ids(expiry_candidates(classify(tables.with_logins(noisy), P))) == base


def test_idle_and_never_used_are_disjoint_and_in_scope(tables):
    c = classify(tables, P)
    assert c.where("idle AND never_used").count() == 0
    assert c.groupBy("entity_id").count().where("count > 1").count() == 0


@settings(max_examples=6, deadline=None)
@given(shift=st.integers(min_value=-40, max_value=40))
def test_rerunning_with_the_next_ledger_opens_nothing_and_keeps_removables(tables, shift):
    p = P.with_(as_of=P.as_of + timedelta(days=shift))
    contacts = technical_contacts(expiry_candidates(classify(tables, p)), tables.connections, tables.revisions, tables.metadata, p)
    prior = ledger_state(tables.ledger)
    first = advance_ledger(prior, contacts.select("entity_id"), p)
    nxt = next_ledger(first)
    second = advance_ledger(nxt, contacts.select("entity_id"), p)
    assert second.where("action = 'open'").count() == 0
    removable_before = {r[0] for r in prior.where("status = 'removable'").select("entity_id").collect()}
    removable_after = {r[0] for r in nxt.where("status = 'removable'").select("entity_id").collect()}
    assert removable_before <= removable_after


@pytest.mark.parametrize("mode", [{}, {"compat": True}, {"ignore_case": False}, {"state": "prodaccepted"}])
def test_fused_plan_equals_set_algebra(spark, data_dir, mode):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    p = P.with_(**mode)
    assert ids(expiry_candidates(classify(t, p))) == ids(unfused_candidates(t, p))


def test_single_scan_exemption_equals_semi_join_composition(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "odd"))
    for p in (P, P.with_(ignore_case=False)):
        heads = t.connections.select(F.col("id").alias("eid"), F.col("revision_nr").alias("revision_id"))
        blank = t.metadata.where(folded_eq("key", p.blank_key, p.ignore_case) & (F.col("value") == ""))
        current_blank = heads.join(blank.select("eid", "revision_id"), ["eid", "revision_id"], "left_semi")
        composed = having_attribute(current_blank, t.metadata, p.marker_key, p)
        assert ids(composed) == ids(exempt_entities(t.connections, t.metadata, p))
