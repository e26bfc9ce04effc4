import time
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickerflow.llm.token_store import (BLOCK, Encoder, _encoder, from_planes, read_checksums, read_documents, to_planes,
                                        vocabulary_file, write_store)
from tickerflow.session import run_dir

VOCABULARY = vocabulary_file()
PLAIN = Tokenizer.from_str(VOCABULARY)
ENCODER = Encoder(VOCABULARY)


WORDS = st.sampled_from([*"ab' é,.!7\n \t\r\x0b\x1c\xa0\x00漢", "'s", "<|endoftext|>"])


@settings(max_examples=400, deadline=None)
@given(st.lists(WORDS).map("".join) | st.text())
def test_encoding_by_words_equals_encoding_the_whole_text(text):
    ids = np.frombuffer(ENCODER.encode(text), "<u4").tolist()
    assert ids == PLAIN.encode(text, add_special_tokens=False).ids


def test_a_worker_encodes_on_one_core(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    _encoder.cache_clear()
    encoder = _encoder(VOCABULARY)
    wall, cpu = time.perf_counter(), time.process_time()
    for i in range(200):
        encoder.encode(" ".join(f"word{i}x{k}" for k in range(1000)))
    assert time.process_time() - cpu < 1.2 * (time.perf_counter() - wall)


def test_strings_of_added_tokens_get_their_ids():
    ids = np.frombuffer(ENCODER.encode("one <|endoftext|> two"), "<u4").tolist()
    assert len(ids) == 4 and PLAIN.token_to_id("<|endoftext|>") in ids


@pytest.mark.parametrize("n", [1, 2, 1000, BLOCK])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype="u4")
    planes = to_planes(ids, zstandard.ZstdCompressor())
    assert len(planes) == 4 and (from_planes(planes) == ids).all()


def expected(rows):
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = PLAIN.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


ROWS = [(5, "A line.\nAnother  one"), (1, None), (3, ""), (2, "!!! 0 !"), (2, "a twin"), (2, "a twin"), (None, "no id"),
        (9, "very long " * 150_000), (-4, "ünïcode 漢字 🙂")]


def test_store_returns_every_document_in_order(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, n_tokens string")
    path = run_dir(spark, "token-test")
    write_store(docs.repartition(4), path, VOCABULARY)
    got = sorted(read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == expected(ROWS)
    sums = {(r.start, r.ids_crc32) for r in read_checksums(spark, path).collect()}
    assert sums == {(start, zlib.crc32(ids)) for _, start, _, ids in expected(ROWS)}


def test_empty_table(spark):
    path = run_dir(spark, "token-test")
    write_store(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY)
    assert read_documents(spark, path).count() == 0
