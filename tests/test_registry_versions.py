"""A registry history grown from daily dumps."""

from datetime import date, datetime, timedelta

from dormancy.plans.registry_versions import dumped_versions, extend_history
from dormancy.sources.store import VersionedTable

DUMP = "day date, entity_id long, revision_nr int, name string, created_at timestamp_ntz"
DAYS = [date(2026, 6, 1) + timedelta(days=i) for i in range(5)]
CREATED = datetime(2020, 1, 1)

# Entity 1 gets its first values back, entity 2 leaves and returns, entity 3 has no creation time.
ROWS = [(DAYS[i], 1, nr, "a", CREATED) for i, nr in enumerate([1, 1, 2, 1, 1])]
ROWS += [(DAYS[i], 2, 1, "b", CREATED) for i in (0, 1, 3)] + [(day, 3, 1, "c", None) for day in DAYS]
EXPECTED = {
    (1, 1, "a", CREATED, DAYS[0], DAYS[1]),
    (1, 2, "a", CREATED, DAYS[2], DAYS[2]),
    (1, 1, "a", CREATED, DAYS[3], DAYS[4]),
    (2, 1, "b", CREATED, DAYS[0], DAYS[1]),
    (2, 1, "b", CREATED, DAYS[3], DAYS[3]),
    (3, 1, "c", None, DAYS[0], DAYS[4]),
}


def test_all_dumps_at_once(spark):
    found = [tuple(r) for r in dumped_versions(spark.createDataFrame(ROWS, DUMP)).collect()]
    assert set(found) == EXPECTED and len(found) == len(EXPECTED)


def test_day_by_day_gives_the_same_and_repeated_days_change_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for day in [*DAYS, DAYS[2], DAYS[4]]:
        history = extend_history(table, spark.createDataFrame([r for r in ROWS if r[0] == day], DUMP), day)
    found = [tuple(r) for r in history.collect()]
    assert set(found) == EXPECTED and len(found) == len(EXPECTED)
