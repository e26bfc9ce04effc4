import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerflow.llm import hard_negatives as module
from tickerflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def plain(rows, every, positives=5, negatives=10):
    rows = sorted((i, label, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, label, v, _ in rows)
    found = []
    for anchor, own, a in rows:
        if anchor % every:
            continue
        ranked = sorted((-int(a @ v), i, label) for i, label, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:positives]:
            inside = [r for r in ranked if r[2] != own and 30 * -score <= 100 * -r[0] <= 90 * -score]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:
        for name, value in {"BLOCK": 7, "SPLIT": 40, "ROWS": 3, "COLUMNS": 11}.items():
            monkeypatch.setattr(module, name, value)
    draw = np.random.default_rng(3)
    # Few different values, so that scores tie; a third of the items are copies of one.
    rows = [(i, int(draw.integers(4)), [0.5, 0.25, 0.25] if i % 3 == 0 else (draw.integers(-2, 6, 3) / 8).tolist(), 1) for i in range(300)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, 10) and len(got) > 500


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 0.0], 1), (1, 1, [1.0, 0.0], 1), (2, 2, [0.5, 0.0], 1)]
    odd = [(None, 1, [1.0, 0.0], 1), (3, None, [0.5, 0.0], 1), (4, 2, None, 1), (5, 2, [0.5, None], 1), (6, 2, [0.5, float("nan")], 1),
           (7, 2, [0.5, float("inf")], 1), (8, 2, [0.5], 1), (2, 2, [0.5, 0.0], 1), (1, 1, [1.0, 0.0], 2), (9, 3, [], 1)]
    vectors = spark.createDataFrame(good + odd, SCHEMA)
    assert [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(vectors, F.col("vec_id") == 2).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, 0, [3e5, 1.0], 1), (1, 0, [3e5, 1.0], 1), (2, 1, [2e5, 0.125], 1), (3, 1, [2e5, 0.25], 1)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, 100)
