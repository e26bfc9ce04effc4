-- Cleaned trades more than 10% away from the median price of their ticker-hour.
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
medians AS (
    SELECT ticker, trade_date, trade_hour, quantile_cont(price, 0.5) AS hour_median_price,
        CAST(count(*) AS BIGINT) AS hour_trades
    FROM stg_trades GROUP BY ticker, trade_date, trade_hour
)
SELECT
    t.trade_id, t.ticker, t.event_timestamp, t.trade_date, t.trade_hour, t.price, t.volume,
    m.hour_median_price, m.hour_trades, (t.price - m.hour_median_price) / m.hour_median_price * 100 AS deviation_pct
FROM stg_trades t
JOIN medians m ON t.ticker = m.ticker AND t.trade_date = m.trade_date AND t.trade_hour = m.trade_hour
WHERE abs((t.price - m.hour_median_price) / m.hour_median_price * 100) > 10.0
