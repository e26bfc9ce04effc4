-- Quoted spread size, crossed and missing quotes per ticker-hour.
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
)
SELECT
    ticker, trade_date, trade_hour,
    CAST(count(*) AS BIGINT) AS trades,
    CAST(count(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN 1 END) AS BIGINT) AS quoted,
    CAST(sum(CAST(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN spread_calculated END AS DECIMAL(28, 4)))
        AS DOUBLE) / CAST(count(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN spread_calculated END) AS DOUBLE)
        AS mean_spread,
    max(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN spread_calculated END) AS max_spread,
    avg(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN spread_calculated / price * 10000 END) AS mean_spread_bps,
    CAST(count(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL AND ask < bid THEN 1 END) AS BIGINT) AS crossed,
    100.0 * (count(*) - count(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN 1 END)) / count(*)
        AS missing_quote_pct
FROM stg_trades GROUP BY ticker, trade_date, trade_hour
