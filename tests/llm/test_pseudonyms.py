import re

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.pseudonyms import permute, permute_digits, pseudonymize


def test_permutation_of_every_pair(spark):
    pairs = spark.range(35).select(permute(F.col("id") % 5, F.floor(F.col("id") / 5), (5, 7), F.lit("k"), "x").alias("p")).collect()
    assert {(r.p.a, r.p.b) for r in pairs} == {(a, b) for a in range(5) for b in range(7)}


@pytest.mark.parametrize("n", [2, 3])
def test_permutation_of_every_digit_string(spark, n):
    rows = spark.range(10**n).select(F.lpad(F.col("id").cast("string"), n, "0").alias("d")).select("d", permute_digits(F.col("d"), F.lit("k"), "x").alias("p")).collect()
    assert {r.p for r in rows} == {r.d for r in rows} and sum(r.p == r.d for r in rows) < 10


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


# The values below are made up for the test.
VALID = {"4111 1111 1111 1111": luhn, "5500005555555559": luhn, "+1 (456) 555-2186": lambda v: v.startswith("+1 ("),
         "(456) 555-2186": bool, "42.144.35.254": lambda v: all(int(p) < 256 for p in v.split(".")),
         "2024-02-29": lambda v: 1800 <= int(v[:4]) < 2200, "29.02.2024": bool, "29/02/2024": bool}
INVALID = ["4111 1111 1111 1112", "300.1.1.1", "2023-02-29", "1.2.3.4.5", "12345", "x4111111111111111"]


def test_values_keep_their_form_and_links(spark):
    rows = [(i, f"Some {v}, then {v}. é") for i, v in enumerate([*VALID, *INVALID])] + [(99, "x " * 50_000 + "5500005555555559")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymize(docs, "secret").collect()}
    for i, (value, check) in enumerate(VALID.items()):
        first, second = re.fullmatch(r"Some (.*), then (.*)\. é", got[i].text).groups()
        assert first == second != value and check(first) and got[i].n_replaced == 2
        if value.count(".") != 3:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value)
    for i in range(len(VALID), len(rows) - 1):
        assert (got[i].text, got[i].n_replaced) == (rows[i][1], 0)
    card = re.search(r"Some (\d+)", got[1].text)[1]
    assert got[99].text == "x " * 50_000 + card
    other = pseudonymize(docs, "another").filter("doc_id = 1").first()
    assert other.text != got[1].text


# Made up for the test: values beside each other, and how many of them must change.
NEIGHBOURS = {"4111 1111 1111 1111 123": 1, "1234 4111 1111 1111 1111 99": 1, "2021-03-04 2021-03-05": 2, "2021-03-04 12000": 1,
              "4111111111111111 5500005555555559": 2, "4111 1111 1111 1111 2021-03-04": 2, "4111 1111 1111 1111 456 555 2186": 2,
              "+1 456 555 2186 4111 1111 1111 1111": 2, "3782 822463 10005 1234": 1, "41111111 11111111": 1,
              "5500005555555559 29/02/2024 42.144.35.254": 3, "1992 1993 1994 1995 1996": 0, "4111 1111 1111 1111 10.0.0.1": 2}


def test_values_beside_other_numbers(spark):
    rows = list(enumerate([*NEIGHBOURS, "7 " * 20_000 + "4111 1111 1111 1111", "4111 1111 1111 1111"]))
    got = [r for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "secret").orderBy("doc_id").collect()]
    assert {r[1]: g.n_replaced for r, g in zip(rows, got) if r[1] in NEIGHBOURS} == NEIGHBOURS
    card = got[-1].text
    assert got[0].text == f"{card} 123" and got[1].text == f"1234 {card} 99" and got[-2].text == "7 " * 20_000 + card


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, "", "x"), (1, "5500005555555559", "x"), (1, "5500005555555559", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = pseudonymize(docs, "k").collect()
    assert sorted(r.n_replaced for r in got) == [0, 0, 1, 1] and [r.text for r in got if r.doc_id is None] == [None]
    assert pseudonymize(docs.limit(0), "k").count() == 0
