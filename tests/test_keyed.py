"""Keyed set operations, on small rows with repeated and NULL keys."""

from pyspark.sql import functions as F

from dormancy.operators.keyed import add_positions, exclude_keys, first_per_key, prefer_left, restrict_keys


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_exclude_and_restrict(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n")], "id bigint, v string")
    right = spark.createDataFrame([(2, 0.5), (3, 0.1), (None, 0.0)], "id bigint, w double")
    assert rows(exclude_keys(left, right, "id")) == [(1, "a"), (None, "n")]
    assert rows(restrict_keys(left, right, "id")) == [(2, "b"), (2, "b")]
    empty = spark.createDataFrame([], "id bigint")
    assert rows(restrict_keys(left, empty, "id")) == []


def test_prefer_left_keeps_the_left_payload(spark):
    left = spark.createDataFrame([(1, "left")], "id bigint, a string")
    right = spark.createDataFrame([(1, 10), (2, 20)], "id bigint, b int")
    got = rows(prefer_left(left, right, "id").select("id", "a", "b"))
    assert got == [(1, "left", None), (2, None, 20)]


def test_first_per_key_takes_one_whole_row(spark):
    df = spark.createDataFrame(
        [(1, 3, "c", "x3"), (1, 1, "a", None), (1, 2, "b", "x2"), (2, 5, None, "y")],
        "k bigint, o int, p string, q string",
    )
    assert rows(first_per_key(df, "k", "o", "p", "q")) == [(1, "a", None), (2, None, "y")]


def test_positions_are_dense_and_follow_the_order(spark):
    data = [(i % 7, f"n{i:03d}" if i % 5 else None, i) for i in range(200)]
    df = spark.createDataFrame(data, "g int, name string, id bigint").repartition(5)
    order = [F.asc_nulls_first("g"), F.asc_nulls_first("name"), F.asc("id")]
    got = add_positions(df, order).orderBy("position").collect()
    expected = sorted(data, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    assert [r["position"] for r in got] == list(range(1, 201))
    assert [(r["g"], r["name"], r["id"]) for r in got] == expected
