-- The thirteen staging data tests with their failure counts and pass flags.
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
),
tests AS (
    SELECT 'stg_trades' AS model, 'trade_id' AS column_name, 'not_null' AS test,
        (SELECT count(*) FROM stg_trades WHERE trade_id IS NULL) AS failures
    UNION ALL SELECT 'stg_trades', 'ticker', 'not_null', (SELECT count(*) FROM stg_trades WHERE ticker IS NULL)
    UNION ALL SELECT 'stg_trades', 'price', 'not_null', (SELECT count(*) FROM stg_trades WHERE price IS NULL)
    UNION ALL SELECT 'stg_news', 'article_id', 'not_null', (SELECT count(*) FROM stg_news WHERE article_id IS NULL)
    UNION ALL SELECT 'stg_news', 'sentiment_score', 'not_null',
        (SELECT count(*) FROM stg_news WHERE sentiment_score IS NULL)
    UNION ALL SELECT 'stg_prices', 'ticker', 'not_null', (SELECT count(*) FROM stg_prices WHERE ticker IS NULL)
    UNION ALL SELECT 'stg_prices', 'vwap', 'not_null', (SELECT count(*) FROM stg_prices WHERE vwap IS NULL)
    UNION ALL SELECT 'stg_trades', 'trade_id', 'unique', (SELECT count(*) FROM uniq WHERE model = 'stg_trades')
    UNION ALL SELECT 'stg_news', 'article_id', 'unique', (SELECT count(*) FROM uniq WHERE model = 'stg_news')
    UNION ALL SELECT 'stg_trades', 'ticker', 'accepted_values',
        (SELECT count(DISTINCT bad_value) FROM bad WHERE column_name = 'ticker')
    UNION ALL SELECT 'stg_trades', 'action', 'accepted_values',
        (SELECT count(DISTINCT bad_value) FROM bad WHERE column_name = 'action')
    UNION ALL SELECT 'stg_trades', 'trader_type', 'accepted_values',
        (SELECT count(DISTINCT bad_value) FROM bad WHERE column_name = 'trader_type')
    UNION ALL SELECT 'stg_news', 'sentiment', 'accepted_values',
        (SELECT count(DISTINCT bad_value) FROM bad WHERE column_name = 'sentiment')
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM tests
