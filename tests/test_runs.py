"""Whole runs over several days: committing, carrying, rerunning and restarting."""

from datetime import date, datetime

import pytest
from registry_builder import Entity, Registry

from dormancy.plans.backfill import vectorised_backfill
from dormancy.plans.run import ExpiryRun, backfill, committed_outbox, run_expiry
from dormancy.policy import Policy
from dormancy.sources.store import RunStore, new_store_root

P = Policy(as_of=datetime(2024, 7, 1), desk_address="desk@example.org", desk_name="Desk")


def day(d: int, **kw) -> Policy:
    return P.with_(as_of=datetime(2024, 7, d), **kw)


def store(spark) -> RunStore:
    return RunStore(spark, new_store_root(spark, "test-runs"))


def actions(df):
    return [(r["entity_id"], r["action"]) for r in df.collect()]


def test_warn_carry_promote_stay(spark):
    t = Registry([Entity(1)]).tables(spark)
    s = store(spark)
    got = [actions(run_expiry(s, t, day(d))) for d in (1, 2, 15, 16)]
    assert got == [[(1, "open")], [(1, "carry")], [(1, "promote")], [(1, "stay")]]
    notices = [committed_outbox(s, date(2024, 7, d)).count() for d in (1, 2, 15, 16)]
    assert notices == [1, 0, 0, 0]


def test_missed_day_promotes_unless_compat(spark):
    t = Registry([Entity(1)]).tables(spark)
    s = store(spark)
    assert [actions(run_expiry(s, t, day(d))) for d in (1, 16)] == [[(1, "open")], [(1, "promote")]]
    s = store(spark)
    got = [actions(run_expiry(s, t, day(d, compat=True))) for d in (1, 16)]
    assert got == [[(1, "open")], [(1, "carry")]]


def test_login_releases_and_empty_snapshot_is_honoured(spark):
    e = Entity(1, logins=[(datetime(2023, 6, 1), None), (datetime(2024, 7, 5), None)])
    t = Registry([e]).tables(spark)
    s = store(spark)
    got = [actions(run_expiry(s, t, day(d))) for d in (1, 6, 15)]
    assert got == [[(1, "open")], [(1, "release")], []]
    assert s.read_committed(date(2024, 7, 6), "ledger").count() == 0


def test_same_day_twice_gives_the_same_result(spark):
    t = Registry([Entity(1)]).tables(spark)
    s = store(spark)
    first = sorted(run_expiry(s, t, day(1)).collect())
    box1 = sorted(committed_outbox(s, date(2024, 7, 1)).collect())
    second = sorted(run_expiry(s, t, day(1), redo=True).collect())
    box2 = sorted(committed_outbox(s, date(2024, 7, 1)).collect())
    assert first == second and box1 == box2 and len(box1) == 1


def test_stopped_attempt_is_invisible(spark):
    t = Registry([Entity(1)]).tables(spark)
    s = store(spark)
    stopped = ExpiryRun(s, t, day(1))
    stopped.write_labelled()
    stopped.write_outbox()
    stopped.release()
    assert committed_outbox(s, date(2024, 7, 1)) is None
    assert actions(run_expiry(s, t, day(2))) == [(1, "open")]
    box = committed_outbox(s, date(2024, 7, 2)).collect()
    assert [(r["entity_id"], r["deadline"]) for r in box] == [(1, date(2024, 7, 16))]


def test_empty_candidate_set_releases_and_stores_an_empty_ledger(spark):
    e = Entity(1, logins=[(datetime(2024, 6, 30), None)], ledger=[("pending", date(2024, 7, 10))])
    t = Registry([e]).tables(spark)
    s = store(spark)
    assert actions(run_expiry(s, t, day(1))) == [(1, "release")]
    assert s.read_committed(date(2024, 7, 1), "ledger").count() == 0
    counts = {r["stage"]: r["entities"] for r in s.read_committed(date(2024, 7, 1), "stage_counts").collect()}
    assert counts["candidates"] == 0 and len(counts) == 9
    assert s.read_committed(date(2024, 7, 1), "audit/stage=candidates").count() == 0


def test_backfill_carries_the_ledger_and_resumes(spark):
    t = Registry([Entity(1), Entity(2, logins=[(datetime(2023, 6, 1), None), (datetime(2024, 7, 3), None)])]).tables(spark)
    s = store(spark)
    first = backfill(s, t, P, date(2024, 7, 1), date(2024, 7, 4))
    rows = {(r["run_date"].day, r["entity_id"]): r["action"] for r in first.collect()}
    assert rows[(1, 1)] == "open" and rows[(4, 1)] == "carry"
    assert rows[(1, 2)] == "open" and rows[(3, 2)] == "carry" and rows[(4, 2)] == "release"
    again = backfill(s, t, P, date(2024, 7, 1), date(2024, 7, 4))
    assert sorted(again.collect()) == sorted(first.collect())


def test_one_pass_backfill_equals_day_by_day(spark):
    e2 = Entity(2, logins=[(datetime(2023, 6, 1), None), (datetime(2024, 7, 3), None)])
    e3 = Entity(3, ledger=[("pending", date(2024, 7, 2))])
    e4 = Entity(4, logins=[], ledger=[("removable", None)])
    e5 = Entity(5, logins=[(datetime(2024, 6, 30), None)], ledger=[("pending", date(2024, 7, 9))])
    t = Registry([Entity(1), e2, e3, e4, e5]).tables(spark)
    for p, first, last in ((P, date(2024, 7, 1), date(2024, 7, 16)), (P.with_(compat=True), date(2024, 7, 1), date(2024, 7, 3))):
        s1, s2 = store(spark), store(spark)
        a = sorted(backfill(s1, t, p, first, last).collect())
        b = sorted(vectorised_backfill(s2, t, p, first, last).collect())
        assert a == b
        for d in {first, min(date(2024, 7, 15), last), last}:
            for table in ("outbox", "ledger", "stage_counts", "audit"):
                assert sorted(s1.read_committed(d, table).collect()) == sorted(s2.read_committed(d, table).collect())


def test_one_pass_backfill_resumes_after_committed_days(spark):
    t = Registry([Entity(1)]).tables(spark)
    s = store(spark)
    run_expiry(s, t, day(1))
    run_expiry(s, t, day(2))
    rows = vectorised_backfill(s, t, P, date(2024, 7, 1), date(2024, 7, 16)).collect()
    got = {(r["run_date"].day, r["action"]) for r in rows}
    assert {(1, "open"), (2, "carry"), (14, "carry"), (15, "promote"), (16, "stay")} <= got
    assert committed_outbox(s, date(2024, 7, 3)).count() == 0


def test_backfill_keeps_committed_days_after_a_gap(spark):
    t = Registry([Entity(1)]).tables(spark)
    s = store(spark)
    run_expiry(s, t, day(3))
    before = s.read_committed(date(2024, 7, 3), "outbox").collect()
    rows = vectorised_backfill(s, t, P, date(2024, 7, 1), date(2024, 7, 5)).collect()
    assert s.read_committed(date(2024, 7, 3), "outbox").collect() == before and len(before) == 1
    third = [r for r in rows if r["run_date"].day in (3, 4)]
    assert sorted((r["run_date"].day, r["action"], r["deadline"].day) for r in third) == [(3, "open", 17), (4, "carry", 17)]


def test_backfill_stopped_halfway_keeps_its_finished_blocks(spark, monkeypatch):
    t = Registry([Entity(1), Entity(2, logins=[(datetime(2023, 6, 1), None), (datetime(2024, 7, 3), None)])]).tables(spark)
    whole = vectorised_backfill(store(spark), t, P, date(2024, 7, 1), date(2024, 7, 16), block_days=16)
    s = store(spark)
    commit = s.commit_days

    def stop_after_two_blocks(days, *rest):
        if days[0] > date(2024, 7, 6):
            raise InterruptedError
        commit(days, *rest)

    monkeypatch.setattr(s, "commit_days", stop_after_two_blocks)
    with pytest.raises(InterruptedError):
        vectorised_backfill(s, t, P, date(2024, 7, 1), date(2024, 7, 16), block_days=3)
    resumed = RunStore(spark, s.root)
    first_part = resumed.committed_attempts()
    assert [d.day for d, _ in first_part] == [1, 2, 3, 4, 5, 6]
    again = vectorised_backfill(resumed, t, P, date(2024, 7, 1), date(2024, 7, 16), block_days=3)
    assert sorted(again.collect()) == sorted(whole.collect())
    assert resumed.committed_attempts()[:6] == first_part


def test_later_backfill_sees_a_changed_registry_and_policy(spark):
    s = store(spark)
    vectorised_backfill(s, Registry([Entity(1)]).tables(spark), P, date(2024, 7, 2), date(2024, 7, 3))
    changed = Registry([Entity(2)]).tables(spark)
    rows = vectorised_backfill(s, changed, P.with_(notice_days=5), date(2024, 7, 1), date(2024, 7, 3)).collect()
    first = [(r["entity_id"], r["action"], r["deadline"]) for r in rows if r["run_date"].day == 1]
    assert first == [(2, "open", date(2024, 7, 6))]


def test_compat_backfill_equals_single_runs(spark):
    late = Entity(2, logins=[(datetime(2023, 6, 1), None), (datetime(2024, 7, 3, 12), None)])
    t = Registry([Entity(1), late, Entity(3, ledger=[("pending", date(2024, 7, 2))])]).tables(spark)
    singles, replay = store(spark), store(spark)
    want = [(d, *r) for d in (1, 2, 3, 4) for r in run_expiry(singles, t, day(d, compat=True)).collect()]
    got = vectorised_backfill(replay, t, P.with_(compat=True), date(2024, 7, 1), date(2024, 7, 4)).collect()
    assert sorted(want, key=str) == sorted(((r[0].day, *r[1:]) for r in got), key=str)
