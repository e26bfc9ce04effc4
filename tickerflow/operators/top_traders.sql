-- The ten traders with the most volume per ticker, with their volume share.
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
per_trader AS (
    SELECT ticker, trader_id, CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades
    FROM stg_trades WHERE trader_id IS NOT NULL GROUP BY ticker, trader_id
),
totals AS (SELECT ticker, sum(volume) AS ticker_volume FROM stg_trades GROUP BY ticker),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY volume DESC, trader_id ASC) AS trader_rank
    FROM per_trader
)
SELECT
    r.ticker, CAST(r.trader_rank AS INTEGER) AS trader_rank, r.trader_id, r.volume, r.trades,
    CAST(r.volume AS DOUBLE) / CAST(t.ticker_volume AS DOUBLE) AS share
FROM ranked r JOIN totals t ON r.ticker = t.ticker
WHERE r.trader_rank <= 10
