"""Hard negatives against all pairs, with blocks so small that most are ruled out."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargewell.llm import hard_negatives as mining
from tests.llm import plain

SCHEMA = "vec_id long, label int, embedding array<float>"


def test_the_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    places = mining.hilbert(cells, 3)
    assert sorted(places) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1)) == {1}


@pytest.mark.parametrize("bits", [3, 12])
def test_negatives_equal_all_pairs(spark, monkeypatch, bits):
    monkeypatch.setattr(mining, "_BLOCK_BITS", bits)
    monkeypatch.setattr(mining, "_PART", 8 if bits == 3 else 1024)
    chance = random.Random(1)
    rows = [(i, i % 3, [chance.gauss(i % 3 == 0, 0.4) for _ in range(6)]) for i in range(240)]
    rows += [(i, i % 2, rows[0][2]) for i in range(240, 300)]  # one vector many times
    rows += [(300, None, rows[0][2]), (310, 1, None), (320, 1, [float("nan")] * 6), (330, 2, [0.5] * 5 + [None]), (340, 0, [0.5] * 3),
             (341, 0, [0.6] * 3), (342, 1, [0.55] * 3), (350, 1, []), (360, 7, [0.1] * 6)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("block", F.lit("clash"))
    as_stored = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    found = mining.hard_negatives(vectors.union(vectors.where("vec_id < 20")), F.col("vec_id") % 10 == 0)
    want = plain.negatives(as_stored, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and len(want) > 300


def test_no_vectors_and_vectors_too_large(spark):
    vectors = spark.createDataFrame([(i, i % 2, [1e12, 1e12]) for i in range(6)], SCHEMA)
    assert mining.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too large"):
        mining.hard_negatives(vectors, F.lit(True)).collect()
