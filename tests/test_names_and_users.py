"""Misspelt service names, distinct users over ranges of days, and names that change hands."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from dormancy.operators.audience import daily_users, users_by_range
from dormancy.operators.holders import activity_by_holder
from dormancy.operators.near_names import near_names
from dormancy.plans import queries
from dormancy.plans.queries import STANDARD
from dormancy.sources.tables import CONNECTION_HISTORY, LOGIN_LOG, scan_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_names_equal_all_pairs(spark, distance):
    rng = random.Random(distance)
    strings = {"".join(rng.choices("abé😀 ", k=rng.randrange(9))) for _ in range(250)} | {"", "a", "ab", "https://service.example/" * 9}
    names = sorted(strings)[::2] + ["https://service.example/" * 8 + "https://servce.exammple/"]
    known = sorted(strings)[1::2] + names[:20]
    found = near_names(*(spark.createDataFrame([(x,) for x in side], "name string") for side in (names, sorted(set(known)))), distance)
    expected = {(a, b, edits(a, b)) for a in names for b in known if 0 < edits(a, b) <= distance}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("query", [queries.unmatched_login_names, queries.login_name_suggestions])
def test_logins_are_counted_before_they_meet_the_registry(spark, data_dir, query):
    plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    scans = [i for i, line in enumerate(plan) if "loginstamp" in line and "Relation" in line]
    assert scans
    for scan in scans:
        above, at = [], depth[scan]
        for i in range(scan - 1, -1, -1):
            if depth[i] < at:
                above, at = [*above, plan[i].lstrip(" :+-").split()[0]], depth[i]
        assert "Aggregate" in above and "Join" not in above[: above.index("Aggregate")]


def login(stamp, user, name):
    return (stamp, user, name, "idp", None, None)


def test_users_of_a_range_count_once(spark, data_dir):
    logins = scan_table(spark, os.path.join(data_dir, "sf0.01"), "login_log")
    rows = {(r.name_key, r.days): (r.logins, r.users) for r in users_by_range(daily_users(logins, STANDARD), STANDARD).collect()}
    users, counts = defaultdict(set), defaultdict(int)
    for r in logins.where("spentityid IS NOT NULL AND loginstamp < '2026-07-01'").collect():
        for days in (7, 30, 90, 180):
            if r.loginstamp >= STANDARD.as_of - timedelta(days=days):
                users[r.spentityid.lower(), days].add(r.userid)
                counts[r.spentityid.lower(), days] += 1
    assert {key: logins for key, (logins, _) in rows.items()} == counts
    assert all(abs(estimate / len(users[key]) - 1) <= 0.1 for key, (_, estimate) in rows.items())


def test_ranges_end_at_midnight(spark):
    with pytest.raises(ValueError, match="midnight"):
        users_by_range(None, STANDARD.with_(as_of=datetime(2026, 7, 1, 12)))


def test_logins_follow_the_holder_of_a_name(spark):
    day, noon = datetime(2026, 5, 1), datetime(2026, 5, 10, 12)
    history = [
        (1, 1, 0, "https://A", day, day),
        (2, 1, 0, "https://b", day, noon),
        (3, 2, 0, "https://a", day, noon),
        (4, 2, 0, "https://x", day, day),
        (5, 2, 0, "https://never", day, noon),
        (6, 2, 0, "https://a", day, noon),
        (7, 3, 0, "https://unused", None, day),
    ]
    before, after = noon - timedelta(seconds=1), noon + timedelta(hours=1)
    logins = [login(t, "u", "HTTPS://a") for t in (day - timedelta(1), day, before, before, noon, after)]
    logins += [login(after, "u", "https://b"), login(after, "u", "https://x"), login(None, "u", "https://a"), login(after, "u", None)]
    frames = spark.createDataFrame(logins, LOGIN_LOG), spark.createDataFrame(history, CONNECTION_HISTORY)
    found = {r.entity_id: tuple(r)[1:] for r in activity_by_holder(*frames, STANDARD).collect()}
    assert found == {1: (after, 4, 3), 2: (after, 2, 0), 3: (None, 0, 0)}
