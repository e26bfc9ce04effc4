import random
import re
from collections import Counter

from tickerflow.llm.decontamination import benchmark_matches, drop_contaminated

RNG = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


ITEMS = [prose(n) for n in (15, 30, 30, 45, 59)] + [["only", "four", "words", "here"], prose(6)]


def planted(item, edits=0, around=40):
    words = list(item)
    for at in RNG.sample(range(len(words)), edits):
        words[at] = "changed"
    return prose(RNG.randrange(around)) + words + prose(RNG.randrange(around))


def plain_similarity(text, item):
    """The best share of shingles in common over every window of the item's length."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    shingles = lambda ws: Counter(tuple(ws[i:i + 5]) for i in range(len(ws) - 4))
    theirs, best = shingles(item), 0.0
    for at in range(max(1, len(words) - len(item) + 1)):
        own = shingles(words[at:at + len(item)])
        best = max(best, sum((own & theirs).values()) / max(1, sum((own | theirs).values())))
    return best


def test_matches_equal_comparing_every_window(spark):
    texts = [" ".join(planted(item, edits)) for item in ITEMS for edits in (0, 0, 1, 1, 2, 4) if len(item) > 5]
    texts += [" ".join(prose(200)) for _ in range(20)]
    texts += [", ".join(ITEMS[3]).upper() + "!\n" + "-".join(ITEMS[0]), " ".join(ITEMS[1][:-2]), " ".join(ITEMS[5])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(ITEMS)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_matches(docs, items).collect()}
    want = {(d, i): round(s, 9) for d, t in enumerate(texts) for i, w in enumerate(ITEMS)
            if len(w) >= 5 and (s := plain_similarity(t, w)) >= 0.8}
    assert got == want and len(want) > 15


def test_odd_rows(spark):
    item = " ".join(ITEMS[1])
    rows = [(1, item, 1), (1, item, 2), (1, "clean " * 9, 3), (None, item, 4), (None, None, 5), (2, "", 6), (3, None, 7),
            (4, "and so on " * 60_000 + item, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(None, item), (7, None), (7, item), (8, "")], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.item_id for r in kept.collect()) == [3, 5, 6, 7]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), items).count() == 0
