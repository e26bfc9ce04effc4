-- NULL counts of the not-null tests by day, with the day's row count.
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
priced AS (
    SELECT
        upper(ticker) AS ticker,
        date_trunc('minute', timezone('UTC', event_timestamp)) AS bar_timestamp,
        timezone('UTC', event_timestamp) AS ts, trade_id, price, volume
    FROM raw_trades
    WHERE price > 0 AND volume > 0
),
stg_prices AS (
    SELECT
        ticker, bar_timestamp,
        CAST(bar_timestamp AS DATE) AS price_date,
        CAST(hour(bar_timestamp) AS INTEGER) AS price_hour,
        max(price) AS high,
        min(price) AS low,
        CAST(sum(volume) AS BIGINT) AS total_volume,
        CAST(sum(CAST(price AS DECIMAL(18, 2)) * CAST(volume AS DECIMAL(20, 0))) AS DOUBLE)
            / CAST(sum(volume) AS DOUBLE) AS vwap,
        CAST(count(*) AS BIGINT) AS trade_count
    FROM priced
    GROUP BY ticker, bar_timestamp
),
counts AS (
    SELECT 'stg_trades' AS model, 'trade_id' AS column_name, trade_date AS day,
        count(*) - count(trade_id) AS null_rows, count(*) AS total_rows FROM stg_trades GROUP BY trade_date
    UNION ALL SELECT 'stg_trades', 'ticker', trade_date, count(*) - count(ticker), count(*) FROM stg_trades GROUP BY trade_date
    UNION ALL SELECT 'stg_trades', 'price', trade_date, count(*) - count(price), count(*) FROM stg_trades GROUP BY trade_date
    UNION ALL SELECT 'stg_news', 'article_id', news_date, count(*) - count(article_id), count(*) FROM stg_news GROUP BY news_date
    UNION ALL SELECT 'stg_news', 'sentiment_score', news_date, count(*) - count(sentiment_score), count(*)
        FROM stg_news GROUP BY news_date
    UNION ALL SELECT 'stg_prices', 'ticker', price_date, count(*) - count(ticker), count(*) FROM stg_prices GROUP BY price_date
    UNION ALL SELECT 'stg_prices', 'vwap', price_date, count(*) - count(vwap), count(*) FROM stg_prices GROUP BY price_date
)
SELECT model, column_name, day, CAST(null_rows AS BIGINT) AS null_rows, CAST(total_rows AS BIGINT) AS total_rows
FROM counts WHERE null_rows > 0
