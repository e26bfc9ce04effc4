import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerflow.llm.nearest import chi_square_quantile, nearest, search_embeddings


def brute_force(rows, every, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i in np.nonzero(ids % every == 0)[0]:
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def recall(got, want):
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert found.keys() == want.keys()
    for q, ranks in found.items():
        assert sorted(ranks) == list(range(1, len(want[q]) + 1))
        assert [ranks[i] for i in sorted(ranks)] == sorted(ranks.values(), key=lambda x: (-x[1], x[0]))
    return np.mean([len({i for i, _ in want[q]} & {i for i, _ in found[q].values()}) / max(1, len(want[q])) for q in want])


def test_quantile():
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.5916, abs=1e-3)


def test_recall_on_test_vectors(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert recall(search_embeddings(spark, medium_dir).collect(), brute_force([tuple(r) for r in rows], 20, 20)) >= 0.9


def test_recall_over_many_cells_and_lengths(spark, monkeypatch):
    monkeypatch.setattr("tickerflow.llm.nearest.CELL", 50)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.4 * rng.standard_normal(16)) * rng.uniform(0.5, 2)) for i in range(1500)]
    rows += [(1500 + i, rows[0][1]) for i in range(100)]
    docs = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    assert recall(nearest(docs, F.col("vec_id") % 20 == 0, 10).collect(), brute_force(rows, 20, 10)) >= 0.9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (20, [0.5, nan]), (40, [inf, 1.0]), (5, [None, 1.0]),
            (60, [1.0]), (7, [0.0, -1.0]), (8, []), (80, [1.0, 0.0])]
    docs = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = [tuple(r) for r in nearest(docs, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 80, 1.0), (0, 3, 7, 0.0), (80, 1, 0, 1.0), (80, 2, 1, 1.0), (80, 3, 7, 0.0)]
    assert nearest(docs.limit(0), F.col("vec_id") % 20 == 0).count() == 0
