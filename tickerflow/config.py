"""Shared parameters of the market and news models."""

from __future__ import annotations

# The eight listed tickers, in the producer's order.
TICKERS = ("AAPL", "TSLA", "MSFT", "GOOGL", "AMZN", "NVDA", "SPY", "META")

# Tickers that count as AI stocks.
AI_TICKERS = ("NVDA", "MSFT", "GOOGL", "AMZN", "META")

# Tickers whose hourly close is shown beside AI news, in column order.
PULSE_TICKERS = ("NVDA", "MSFT", "GOOGL", "AMZN", "META", "SPY")

# Tickers whose next-hour move is measured against AI news hours.
AI_IMPACT_TICKERS = ("NVDA", "MSFT", "AMZN")

# Headline keywords per ticker, in priority order: the first ticker with a
# keyword that is a substring of the lower-cased headline wins.
TICKER_KEYWORDS = (
    ("AAPL", ("apple", "iphone", "ipad", "mac", "tim cook")),
    ("TSLA", ("tesla", "elon musk", "electric vehicle", "ev")),
    ("MSFT", ("microsoft", "azure", "openai", "copilot", "bing")),
    ("GOOGL", ("google", "alphabet", "gemini", "deepmind", "waymo")),
    ("AMZN", ("amazon", "aws", "bezos", "prime")),
    ("NVDA", ("nvidia", "jensen huang", "gpu", "cuda", "chips")),
    ("SPY", ("s&p", "federal reserve", "fed", "inflation", "interest rate", "market")),
    ("META", ("meta", "facebook", "instagram", "whatsapp", "zuckerberg", "llama")),
)

# Tag for headlines that match no ticker keyword.
GENERAL_TAG = "GENERAL"

# Headline substrings (any case) that make an article AI news.
AI_NEWS_TERMS = ("ai", "artificial intelligence", "openai", "anthropic")

# Words counted per hour in the AI sector pulse, in column order.
AI_MENTION_TERMS = ("anthropic", "openai", "nvidia", "chatgpt")

# Accepted values of the staging data tests.
TRADE_ACTIONS = ("buy", "sell")
TRADER_TYPES = ("retail", "institutional", "algo")
ORDER_TYPES = ("market", "limit", "stop")
SENTIMENT_LABELS = ("positive", "negative", "neutral")

# Market sessions by UTC hour: [start, end) hours of pre-market and regular.
PRE_MARKET_HOURS = (4, 9)
REGULAR_HOURS = (9, 16)

# Scored news below this confidence is left out of the staging model.
MIN_SENTIMENT_SCORE = 0.5

# Hours after publication at which the price reaction is read.
HORIZONS_HOURS = (1, 4)

# An hour is a volume spike above this multiple of its bar-weighted baseline.
SPIKE_FACTOR = 2

# An hour with more AI articles than this is a major AI event.
MAJOR_AI_EVENT_THRESHOLD = 3

# Quantile of execution latency in the hourly activity mart.
LATENCY_QUANTILE = 0.95

# A trade landing more than this many minutes after it happened is late.
LATE_TRADE_MINUTES = 10

# Freshness limits in seconds on the newest ingested_at: (warn, error).
FRESHNESS_LIMITS = {
    "trades": (60, 300),
    "news": (3600, 86400),
}

# Sentiment model scoring landed headlines, and its input limit in tokens.
SENTIMENT_MODEL = "ProsusAI/finbert"
SENTIMENT_MAX_TOKENS = 512

# Name of the trade topic.
TRADE_TOPIC = "trades"

# Ingest commit rule: at least every this many messages or seconds.
INGEST_MAX_MESSAGES = 100
INGEST_MAX_DELAY_SECONDS = 10

# Seconds between headline scoring passes.
SCORING_INTERVAL_SECONDS = 60
