"""Values outside the usual range are neither rounded, lost nor fatal."""

import datetime as dt
import json

import pytest

from tickerflow.operators.bars import bars_from_trades
from tickerflow.operators.sentiment import LexiconScorer, default_scorer
from tickerflow.schemas import TRADE_MESSAGES
from tickerflow.sources.topic import decode_trades, quarantine_trades

AT = dt.datetime(2024, 3, 4, 14, 30, 5)


@pytest.mark.parametrize("prices, vwap", [((0.004, 0.0049), 0.00445), ((1e17, 1e17), 1e17), ((0.1, 0.1, 0.1), 0.1)])
def test_vwap_keeps_the_precision_of_prices(spark, prices, vwap):
    trades = spark.createDataFrame([("X", AT, str(i), p, 7) for i, p in enumerate(prices)],
                                   "ticker string, event_timestamp timestamp, trade_id string, price double, volume long")
    bar = bars_from_trades(trades).first()
    assert bar.vwap == pytest.approx(vwap) and bar.low <= bar.vwap <= bar.high


def messages(spark, **changes):
    """One message, made up for the test."""
    fields = {"trade_id": "t", "ticker": "SPY", "action": "buy", "price": 1.5, "volume": 3, "bid": 1.4, "ask": 1.6, "spread": 0.2,
              "trader_id": "a", "trader_type": "algo", "order_type": "limit", "execution_latency_ms": 5, "session": "regular",
              "event_timestamp": "2024-03-04T14:30:05Z"}
    row = (0, 0, "trades", AT, bytearray(json.dumps(fields | changes).encode()))
    return spark.createDataFrame([row], "msg_offset long, msg_partition int, topic string, msg_timestamp timestamp, payload binary").select(
        *TRADE_MESSAGES.fieldNames())


def test_a_number_over_64_bits_is_quarantined(spark):
    assert quarantine_trades(messages(spark, volume=2**63)).first().reason == "wrong_type"
    assert decode_trades(messages(spark, volume=2**63 - 1)).first().volume == 2**63 - 1


def test_nanoseconds_are_cut_to_microseconds(spark):
    trade = decode_trades(messages(spark, event_timestamp="2024-03-04T14:30:05.123456789Z")).first()
    assert trade.event_timestamp == AT.replace(microsecond=123456)


def test_a_missing_model_is_an_error(spark, tmp_path):
    assert isinstance(default_scorer(), LexiconScorer)
    with pytest.raises(FileNotFoundError):
        default_scorer(str(tmp_path))
