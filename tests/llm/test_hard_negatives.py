"""Hard negatives against a brute-force search, over small made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from dormancy.llm.hard_negatives import hard_negatives, quantized

VECTORS = "vec_id long, label int, vector array<long>, shard int, block int"


def brute_force(rows, every):
    """Anchors, positives and negatives by sorting all pairs."""
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    rows = [row for row in rows if None not in row]
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-dot(vector, other), vec, kind) for vec, kind, other in rows if vec != anchor)
        for aim, positive, _ in [row for row in ranked if row[2] == label][:5]:
            fits = [row for row in ranked if row[2] != label and 50 * -aim <= 100 * -row[0] <= 95 * -aim]
            for rank, (score, negative, _) in enumerate(fits[:3], 1):
                yield anchor, positive, rank, negative, -aim, -score


@pytest.mark.parametrize("scale, shard_rows", [(3, 10_000), (40, 150), (2**28, 300)])
def test_equals_brute_force(spark, scale, shard_rows):
    rng = random.Random(scale)
    rows = [(i, rng.randrange(3), [rng.randrange(-scale, scale + 1) for _ in range(5)]) for i in range(900)]
    # Many copies of one vector, short and empty ones, and rows that take no part.
    rows += [(i, i % 4, [scale, 0, scale, 1, -1]) for i in range(900, 1200)]
    rows += [(1200, 1, [scale]), (1201, 1, []), (1250, None, [1]), (1300, 1, None), (1350, 9, [1, 1])]
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], VECTORS)
    found = hard_negatives(frame, F.col("vec_id") % 50 == 0, shard_rows=shard_rows, block_anchors=7)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 50))


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_quantized_vectors_are_rounded_down_and_sound(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([nan],), ([1.0, inf],), ([-inf],), ([None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(quantized(F.col("v")))
    assert [row[0] for row in found.collect()] == [[128, -1], None, None, None, None, None, []]
