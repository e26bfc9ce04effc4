-- Daily OHLCV, VWAP, trade count and buy and sell volume per ticker.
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
ordered AS (
    SELECT *,
        first_value(price) OVER w AS open, last_value(price) OVER w AS close
    FROM stg_trades
    WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY event_timestamp, trade_id NULLS FIRST, price
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT
    ticker, trade_date, any_value(open) AS open, max(price) AS high, min(price) AS low,
    any_value(close) AS close, CAST(sum(volume) AS BIGINT) AS volume,
    CAST(sum(CAST(price AS DECIMAL(18, 2)) * CAST(volume AS DECIMAL(20, 0))) AS DOUBLE)
        / CAST(sum(volume) AS DOUBLE) AS vwap,
    CAST(count(*) AS BIGINT) AS trades,
    CAST(coalesce(sum(CASE WHEN action = 'buy' THEN volume END), 0) AS BIGINT) AS buy_volume,
    CAST(coalesce(sum(CASE WHEN action = 'sell' THEN volume END), 0) AS BIGINT) AS sell_volume
FROM ordered GROUP BY ticker, trade_date
