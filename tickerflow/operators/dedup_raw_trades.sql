-- One row per trade_id, its first landed copy, with the copy count; NULL ids kept.
WITH ranked AS (
    SELECT trade_id, ticker, action, price, volume, bid, ask, spread, trader_id, trader_type, order_type, execution_latency_ms, session, timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', ingested_at) AS ingested_at,
        row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at, event_timestamp NULLS FIRST,
            price NULLS FIRST, volume NULLS FIRST, execution_latency_ms NULLS FIRST, ticker NULLS FIRST,
            action NULLS FIRST, bid NULLS FIRST, ask NULLS FIRST, spread NULLS FIRST, trader_id NULLS FIRST,
            trader_type NULLS FIRST, order_type NULLS FIRST, session NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY trade_id) AS copies
    FROM raw_trades WHERE trade_id IS NOT NULL
)
SELECT trade_id, ticker, action, price, volume, bid, ask, spread, trader_id, trader_type, order_type,
    execution_latency_ms, session, event_timestamp, ingested_at, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
UNION ALL
SELECT trade_id, ticker, action, price, volume, bid, ask, spread, trader_id, trader_type, order_type, execution_latency_ms, session, timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', ingested_at) AS ingested_at, CAST(1 AS BIGINT) FROM raw_trades WHERE trade_id IS NULL
