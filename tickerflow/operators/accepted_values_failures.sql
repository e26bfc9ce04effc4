-- Values failing the accepted-values tests, with their row counts.
WITH stg_trades AS (
    SELECT
        trade_id, upper(ticker) AS ticker, lower(action) AS action, price, volume, bid, ask,
        ask - bid AS spread_calculated, trader_id, lower(trader_type) AS trader_type,
        lower(order_type) AS order_type, execution_latency_ms, lower(session) AS session,
        timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', ingested_at) AS ingested_at,
        CAST(timezone('UTC', event_timestamp) AS DATE) AS trade_date,
        CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS trade_hour,
        CAST(minute(timezone('UTC', event_timestamp)) AS INTEGER) AS trade_minute,
        price * volume AS trade_value
    FROM raw_trades
    WHERE price > 0 AND volume > 0 AND trade_id IS NOT NULL AND ticker IS NOT NULL
),
stg_news AS (
    SELECT
        article_id, upper(ticker) AS ticker, trim(headline, ' ') AS headline, source AS news_source,
        lower(sentiment) AS sentiment, sentiment_score,
        timezone('UTC', published_at) AS published_at, timezone('UTC', ingested_at) AS ingested_at,
        CAST(timezone('UTC', published_at) AS DATE) AS news_date,
        CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS news_hour,
        CAST(CASE WHEN sentiment = 'positive' THEN 1 WHEN sentiment = 'negative' THEN -1 ELSE 0 END AS INTEGER)
            AS sentiment_numeric
    FROM raw_news
    WHERE article_id IS NOT NULL AND headline IS NOT NULL AND sentiment_score >= 0.5
),
bad AS (
    SELECT 'stg_trades' AS model, 'ticker' AS column_name, ticker AS bad_value FROM stg_trades
        WHERE ticker IS NOT NULL AND ticker NOT IN ('AAPL', 'TSLA', 'MSFT', 'GOOGL', 'AMZN', 'NVDA', 'SPY', 'META')
    UNION ALL
    SELECT 'stg_trades', 'action', action FROM stg_trades WHERE action IS NOT NULL AND action NOT IN ('buy', 'sell')
    UNION ALL
    SELECT 'stg_trades', 'trader_type', trader_type FROM stg_trades
        WHERE trader_type IS NOT NULL AND trader_type NOT IN ('retail', 'institutional', 'algo')
    UNION ALL
    SELECT 'stg_news', 'sentiment', sentiment FROM stg_news
        WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positive', 'negative', 'neutral')
)
SELECT model, column_name, bad_value, CAST(count(*) AS BIGINT) AS rows
FROM bad GROUP BY ALL
