-- Per trader: trades, volume, value, tickers, types, active span and share of all trades.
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
    trader_id,
    CAST(count(*) AS BIGINT) AS trades,
    CAST(sum(volume) AS BIGINT) AS volume,
    CAST(sum(CAST(trade_value AS DECIMAL(28, 4))) AS DOUBLE) AS trade_value,
    CAST(count(DISTINCT ticker) AS BIGINT) AS tickers,
    CAST(count(DISTINCT trader_type) AS BIGINT) AS trader_types,
    min(event_timestamp) AS first_trade,
    max(event_timestamp) AS last_trade,
    count(*) / (SELECT count(*) FROM stg_trades) AS share_of_trades
FROM stg_trades GROUP BY trader_id
