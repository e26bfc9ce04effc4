-- Repeated trade and article ids with row counts and whether their rows are identical.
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
uniq AS (
    SELECT 'stg_trades' AS model, 'trade_id' AS column_name, trade_id AS value, CAST(count(*) AS BIGINT) AS rows,
        count(DISTINCT (ticker, action, price, volume, bid, ask, spread_calculated, trader_id, trader_type,
            order_type, execution_latency_ms, session, event_timestamp, trade_date, trade_hour, trade_minute,
            trade_value)) = 1 AS identical_rows
    FROM stg_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_news', 'article_id', article_id, CAST(count(*) AS BIGINT),
        count(DISTINCT (ticker, headline, news_source, sentiment, sentiment_score, published_at, news_date,
            news_hour, sentiment_numeric)) = 1
    FROM stg_news WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
)
SELECT * FROM uniq
