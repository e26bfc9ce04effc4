import hashlib
from collections import Counter

import numpy as np
import pytest

from tickerflow.llm.line_dedup import LineTable, drop_common_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 5000, 100_000])
def test_line_table_is_minimal_and_exact(n):
    rng = np.random.default_rng(n)
    lines = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
    counts = rng.integers(1, 1000, len(lines))
    table = LineTable.build(lines, counts)
    assert (table.count(lines) == counts).all() and len(table.counts) == max(1, len(lines))
    others = rng.integers(0, 2**64, 10_000, dtype=np.uint64)
    assert not table.count(others[~np.isin(others, lines)]).any()


def brute_force(rows, min_docs, min_chars):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    found = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or found[key(x)] < min_docs]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


ROWS = [(1, "Menu\nfirst text\n menu\t"), (2, "MENU\nsecond text"), (3, "menu"), (4, None), (5, ""), (5, ""), (6, "\n\n"),
        (7, "É\nmenu x"), (8, "é\nÉ"), (None, "É\r"), (9, "x\n" * 20_000), (10, "x"), (10, "x"), (11, "a \nmenu")]


@pytest.mark.parametrize("min_chars", [1, 2])
@pytest.mark.parametrize("sharding", [{}, {"shard_lines": 1, "group_shards": 1}])
def test_equals_brute_force(spark, min_chars, sharding):
    docs = spark.createDataFrame([(i, t, "old") for i, t in ROWS], "doc_id long, text string, n_lines string")
    got = drop_common_lines(docs.repartition(3), 3, min_chars, **sharding)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(ROWS, 3, min_chars)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_test_documents_equal_brute_force(spark, medium_dir):
    from tickerflow.llm.line_dedup import drop_lines_of_documents
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in brute_force(rows, 10, 1)}
    assert {tuple(r) for r in drop_lines_of_documents(spark, medium_dir).collect()} == want
