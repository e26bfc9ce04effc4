"""The trade topic codec against a plain Python reading of the decode rule."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tickerflow.schemas import TRADE_FIELD_NAMES, TRADE_MESSAGES
from tickerflow.sources.tables import read_table
from tickerflow.sources.topic import decode_trades, encode_trades, quarantine_trades

STRINGS = {"trade_id", "ticker", "action", "trader_id", "trader_type", "order_type", "session", "event_timestamp"}
DOUBLES = {"price", "bid", "ask", "spread"}
TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def brute_force(payload):
    """Reason a payload is rejected, or None with the decoded fields."""
    if payload is None:
        return "bad_json", None
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    if any(k not in doc for k in TRADE_FIELD_NAMES):
        return "missing_key", None
    for k in TRADE_FIELD_NAMES:
        v = doc[k]
        if v is None:
            continue
        if k in STRINGS:
            ok = isinstance(v, str)
        elif k in DOUBLES:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        else:
            ok = (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())
        if not ok:
            return "wrong_type", None
    ts = doc["event_timestamp"]
    if ts is not None:
        if not TS.match(ts):
            return "bad_timestamp", None
        doc["event_timestamp"] = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    return None, doc


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_decode_and_quarantine_match_brute_force(spark, request, which):
    messages = read_table(spark, request.getfixturevalue(which), "trade_messages")
    expected = {}
    for r in messages.collect():
        expected[(r.msg_partition, r.msg_offset)] = brute_force(r.payload)
    good = {(r.msg_partition, r.msg_offset): r for r in decode_trades(messages).collect()}
    bad = {(r.msg_partition, r.msg_offset): r.reason for r in quarantine_trades(messages).collect()}
    assert set(good) | set(bad) == set(expected) and not set(good) & set(bad)
    for key, (reason, doc) in expected.items():
        if reason:
            assert bad.get(key) == reason, key
        else:
            row = good[key]
            for k in TRADE_FIELD_NAMES:
                want = doc[k]
                if k in DOUBLES and want is not None:
                    want = float(want)
                assert row[k] == want, (key, k, row[k], want)


def _messages(spark, payloads):
    rows = [(i, 0, "trades", dt.datetime(2024, 3, 4), None if p is None else bytearray(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TRADE_MESSAGES)


def _good(**over):
    base = {"trade_id": "x", "ticker": "NVDA", "action": "buy", "price": 1.5, "volume": 3, "bid": 1.49,
            "ask": 1.51, "spread": 0.02, "trader_id": "u", "trader_type": "algo", "order_type": "market",
            "execution_latency_ms": 5, "session": "regular", "event_timestamp": "2024-03-04T14:30:05+00:00"}
    base.update(over)
    return json.dumps(base).encode()


def test_malformed_messages_get_their_reason(spark):
    # Made-up payloads covering each rejection reason.
    missing = json.loads(_good())
    del missing["spread"]
    payloads = [
        b"\xff\xfe{}", b"", b"heartbeat", b'{"trade_id": "x", "ticker":', b"[1, 2]",
        json.dumps(missing).encode(), _good(price="1.5"), _good(volume=2.5), _good(ticker=7),
        _good(event_timestamp="2024-03-04 14:30:05"), _good(event_timestamp="2024-03-04T14:30:05"),
        _good(event_timestamp=None), _good(extra="kept out"), _good(event_timestamp="2024-03-04T09:30:05.5-05:00"),
        None, _good(volume=7).replace(b'"volume": 7', b'"volume": 1e3'),
        _good() + b" trailing", _good() + _good(), _good() + b"]", _good() + b"\r\n",
    ]
    reasons = ["bad_encoding", "bad_json", "bad_json", "bad_json", "bad_json", "missing_key", "wrong_type",
               "wrong_type", "wrong_type", "bad_timestamp", "bad_timestamp", None, None, None, "bad_json", None,
               "bad_json", "bad_json", "bad_json", None]
    df = _messages(spark, payloads)
    bad = {r.msg_offset: r.reason for r in quarantine_trades(df).collect()}
    good = {r.msg_offset: r for r in decode_trades(df).collect()}
    for i, reason in enumerate(reasons):
        assert bad.get(i) == reason, (i, payloads[i])
    assert good[11].event_timestamp is None
    assert good[13].event_timestamp == dt.datetime(2024, 3, 4, 14, 30, 5, 500000)
    assert good[12].price == 1.5
    assert good[15].volume == 1000


def test_replay_round_trip(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_trades")
    encoded = encode_trades(raw)
    sample = encoded.first().value
    assert list(json.loads(sample)) == list(TRADE_FIELD_NAMES)
    assert re.search(r'"event_timestamp":"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00"', sample)
    messages = encoded.select(
        F.monotonically_increasing_id().alias("msg_offset"), F.lit(0).alias("msg_partition"),
        F.lit("trades").alias("topic"), F.current_timestamp().alias("msg_timestamp"),
        F.col("value").cast("binary").alias("payload"))
    decoded = decode_trades(messages, keep_position=False)
    original = raw.select(*TRADE_FIELD_NAMES)
    assert quarantine_trades(messages).count() == 0
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0
