-- Trades, volume, value, VWAP and algo share per ticker, day and UTC-hour session.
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
    ticker, trade_date,
    CASE WHEN hour(event_timestamp) BETWEEN 4 AND 8 THEN 'pre_market'
        WHEN hour(event_timestamp) BETWEEN 9 AND 15 THEN 'regular' ELSE 'after_hours' END AS session,
    CAST(count(*) AS BIGINT) AS trades,
    CAST(sum(volume) AS BIGINT) AS volume,
    CAST(sum(CAST(trade_value AS DECIMAL(28, 4))) AS DOUBLE) AS trade_value,
    CAST(sum(CAST(price AS DECIMAL(18, 2)) * CAST(volume AS DECIMAL(20, 0))) AS DOUBLE)
        / CAST(sum(volume) AS DOUBLE) AS vwap,
    100.0 * count(CASE WHEN trader_type = 'algo' THEN 1 END) / count(*) AS algo_pct
FROM stg_trades GROUP BY ALL
