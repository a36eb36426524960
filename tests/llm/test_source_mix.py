"""Mixes of small made-up sources: targets, balance and repeatability."""

import random

import numpy as np
import pytest

from dormancy.llm.source_mix import balanced_choice, mix_sources, mixed_documents, source_targets

DOCUMENTS = "doc_id long, source string, text string, size string, number string, target string"


def made_up(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], DOCUMENTS)


def test_targets_share_all_words_by_weight_up_to_the_limit(spark):
    sources = spark.createDataFrame([("a", 100, 1), ("b", 100, 2), ("c", 1, 3), ("d", 0, 3), ("e", 2, 3)], "source string, source_size long, weight int")
    found = {row.source: row.target for row in source_targets(sources).collect()}
    # c, d and e stop at 3 times their size; the other 194 words go to a and b, 1 to 2.
    assert found == pytest.approx({"a": 194 / 3, "b": 194 * 2 / 3, "c": 3, "d": 0, "e": 6})


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["x", "y", "z", None]), "w " * rng.choice([1, 5, 30, 200])) for i in range(2000)]
    rows += [(-1, "empty", None), (-2, "empty", ""), (-3, "x", "a b c\n\td"), (-3, "x", "a b c\n\td")]
    found = mix_sources(made_up(spark, rows)).toPandas()
    assert len(found) == len(rows)
    assert set(found.loc[found.doc_id == -3, "size"]) == {3}
    assert (found.taken <= 3 * found["size"]).all() and (found.taken % found["size"].clip(lower=1) == 0).all()
    taken = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(taken.taken - taken.target) <= 100).all()
    again = mix_sources(made_up(spark, rows[::-1]).repartition(5)).toPandas()
    order = ["doc_id", "taken"]
    assert found.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))


def test_cells_leave_little_that_is_decided_together(spark):
    rng = random.Random(5)
    rows = [(i, "only", rng.randrange(1, 50)) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    total = sum(size for *_, size in rows)
    sources = spark.createDataFrame([("only", total, total * 1.4, 600, 1)], "source string, source_size long, target double, documents long, number long")
    found = mixed_documents(documents, sources, cell_documents=20).toPandas()
    assert sorted(found.doc_id) == list(range(600))
    assert abs(found.taken.sum() - 1.4 * total) <= 50
    assert abs((found.taken > found["size"]).sum() - 0.4 * 600) <= 5


def test_choice_keeps_sums_and_chances():
    rng = np.random.default_rng(6)
    size = np.append(rng.integers(1, 100, 2000), [5000, 3000])
    chosen = np.array([balanced_choice(size, np.full(2002, 0.3), seed) for seed in range(100)])
    assert np.isin(chosen, (0, 1)).all()
    assert np.abs(chosen @ size - 0.3 * size.sum()).max() <= 100
    assert np.abs(chosen.sum(axis=1) - 0.3 * 2002).max() <= 3
    assert 0.1 < chosen[:, -2:].mean() < 0.5


def test_equal_sizes_and_single_documents():
    assert balanced_choice(np.full(10, 7), np.full(10, 0.5), 1).sum() == 5
    assert balanced_choice(np.array([7]), np.array([0.9]), 1).tolist() == [1.0]
    assert balanced_choice(np.array([0, 0]), np.array([0.5, 0.5]), 1).sum() == 1


def test_no_documents(spark):
    assert mix_sources(made_up(spark, [])).count() == 0
