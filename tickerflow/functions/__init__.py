"""Column helpers shared by the models.  All are built-in expressions, so
they stay inside whole-stage code generation."""

from tickerflow.functions.columns import (
    contains_any,
    div0,
    is_ai_stock,
    major_ai_event,
    market_session,
    minute_start,
    pct_of,
    sentiment_numeric,
    tag_ticker,
    value_sum,
)

__all__ = [
    "contains_any", "div0", "is_ai_stock",
    "major_ai_event", "market_session", "minute_start", "pct_of", "sentiment_numeric",
    "tag_ticker", "value_sum",
]
