import random

import numpy as np
import xxhash

from tickerflow.llm.components import connected_components
from tickerflow.llm.simhash_dedup import anchors, close_pairs, fingerprint, group_documents, keep_one_of_each, near_duplicates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_fingerprint(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").translate(LOWER).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    to = {n: n for n in nodes}
    def root(n):
        while to[n] != n:
            n = to[n]
        return n
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        to[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprints_equal_a_plain_count():
    for text in (None, "", " \n", "One", "one two", "One TWO three", "a b c d", "É é\x0bx\xa0y z q", "aa bb " * 40_000):
        assert fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


def test_every_fingerprint_has_one_home_and_close_ones_reach_it():
    rng = np.random.default_rng(1)
    prints = rng.integers(-2**63, 2**63 - 1, 500)
    rows, homes = anchors(prints, 0)
    assert rows.tolist() == list(range(500))
    for flips in ([], [0], [5, 6], [3, 40], [45, 63]):
        moved = prints ^ np.array(sum(1 << b for b in flips), np.uint64).view(np.int64)
        row, anchor = anchors(moved, len(flips))
        assert set(zip(range(500), homes.tolist())) <= set(zip(row.tolist(), anchor.tolist()))


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    prints = {0, -1, 1, 3}
    for _ in range(150):
        own = rng.getrandbits(64)
        for _ in range(4):
            prints.add((own ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))) - 2**63)
    want = {(a, b) for a in prints for b in prints if a < b and bin((a ^ b) & 2**64 - 1).count("1") <= 2}
    got = close_pairs(spark.createDataFrame([(p,) for p in prints], "simhash long"))
    assert {tuple(r) for r in got.collect()} == want and want


def test_components_equal_union_find(spark):
    rng = random.Random(7)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    links += [(500, 501 + i) for i in range(50)] + [(9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == plain_components(nodes, [x for x in links if x[0] != x[1]])


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_test_documents_equal_brute_force(spark, medium_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    prints = {i: plain_fingerprint(t) for i, t in docs}
    ids = sorted(prints)
    all_prints = np.array([prints[i] for i in ids], np.uint64)
    links = [(i, ids[j]) for k, i in enumerate(ids) for j in np.nonzero(np.bitwise_count(all_prints ^ all_prints[k]) <= 2)[0]]
    groups = plain_components(ids, links)
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in group_documents(spark, medium_dir).collect()}
    assert got == {(i, f"{prints[i]:016x}", groups[i]) for i in ids}


ROWS = [(1, "a b c d e"), (2, "A  b c\nd e"), (3, None), (4, ""), (5, "something else entirely here"), (5, "something else entirely here"),
        (None, "a b c d e"), (None, "alone without an id"), (6, "many words " * 30_000)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, simhash int")
    groups = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(groups, key=str) == sorted([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (None, 1), (None, None), (6, 6)], key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 5, 6, None]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"w{i * j % 97}x{i}" for j in range(1, 30)) for i in range(1, 13)]
    rows = [(None, t) for t in texts[:6]] + [(7, t) for t in texts[6:9]] + [(i, t) for i, t in enumerate(texts[9:])]
    copies = [(None, texts[0]), (None, texts[9]), (7, texts[7]), (50, texts[6])]
    kept = keep_one_of_each(spark.createDataFrame(rows + copies, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
