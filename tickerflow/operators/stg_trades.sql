-- Cleaned trades: valid rows on raw values, normalised case, spread, value and UTC time parts.
SELECT
    trade_id,
    upper(ticker) AS ticker,
    lower(action) AS action,
    price,
    volume,
    bid,
    ask,
    ask - bid AS spread_calculated,
    trader_id,
    lower(trader_type) AS trader_type,
    lower(order_type) AS order_type,
    execution_latency_ms,
    lower(session) AS session,
    timezone('UTC', event_timestamp) AS event_timestamp,
    timezone('UTC', ingested_at) AS ingested_at,
    CAST(timezone('UTC', event_timestamp) AS DATE) AS trade_date,
    CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS trade_hour,
    CAST(minute(timezone('UTC', event_timestamp)) AS INTEGER) AS trade_minute,
    price * volume AS trade_value
FROM raw_trades
WHERE price > 0 AND volume > 0 AND trade_id IS NOT NULL AND ticker IS NOT NULL
