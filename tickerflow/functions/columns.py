"""Scalar Column expressions used across the models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div0(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, 0 when ``b`` is 0, NULL when either is NULL."""
    a, b = _col(a), _col(b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.lit(0.0))
        .otherwise(a.cast("double") / b.cast("double"))
    )


def pct_of(count: Column | str, total: Column | str) -> Column:
    """``100 * count / total`` as a double; NULL when ``total`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(count).cast("double"), _col(total).cast("double"))


def value_sum(price: Column | str, volume: Column | str) -> Column:
    """``sum(price * volume)`` of a group of trades."""
    return F.sum(_col(price) * _col(volume))


def minute_start(ts: Column | str) -> Column:
    """The start of the minute holding ``ts``."""
    return F.date_trunc("minute", _col(ts))


def market_session(ts: Column | str, tz: str = "UTC") -> Column:
    """Market session of an instant by its hour in zone ``tz`` (UTC by default).

    Hours 4-8 are ``pre_market``, 9-15 ``regular`` and all others
    ``after_hours``, an unknown (NULL) instant included; weekends are not
    special.  The hour is read in a UTC session.
    """
    local = _col(ts) if tz == "UTC" else F.from_utc_timestamp(_col(ts), tz)
    hour = F.hour(local)
    pre_lo, pre_hi = config.PRE_MARKET_HOURS
    reg_lo, reg_hi = config.REGULAR_HOURS
    return (
        F.when((hour >= pre_lo) & (hour < pre_hi), F.lit("pre_market"))
        .when((hour >= reg_lo) & (hour < reg_hi), F.lit("regular"))
        .otherwise(F.lit("after_hours"))
    )


def sentiment_numeric(label: Column | str) -> Column:
    """Polarity of a raw label: exactly ``positive`` 1, ``negative`` -1, else 0."""
    label = _col(label)
    return (
        F.when(label == "positive", F.lit(1))
        .when(label == "negative", F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def is_ai_stock(ticker: Column | str, tickers: Iterable[str] = config.AI_TICKERS) -> Column:
    """True for the AI tickers, false otherwise, NULL ticker included."""
    return F.coalesce(_col(ticker).isin(list(tickers)), F.lit(False))


def major_ai_event(count: Column | str,
                   threshold: int = config.MAJOR_AI_EVENT_THRESHOLD) -> Column:
    """True when more than ``threshold`` AI articles fall in the hour."""
    return F.coalesce(_col(count) > threshold, F.lit(False))


def tag_ticker(text: Column | str, keywords=config.TICKER_KEYWORDS,
               default: str = config.GENERAL_TAG) -> Column:
    """First ticker with a keyword inside the lower-cased text, else ``default``.

    Substring matching ignores word boundaries, so "revenue" holds "ev".  The
    rule is one ``CASE`` expression, evaluated in the JVM.  A NULL text gets
    the default.
    """
    lowered = F.lower(_col(text))
    expr = None
    for ticker, words in keywords:
        hit = None
        for word in words:
            cond = lowered.contains(word)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(ticker)) if expr is None else expr.when(hit, F.lit(ticker))
    return expr.otherwise(F.lit(default))


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """True when the lower-cased text holds any of the terms; NULL text is false."""
    lowered = F.lower(_col(text))
    cond = None
    for term in terms:
        c = lowered.contains(term.lower())
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))
