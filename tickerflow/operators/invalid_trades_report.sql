-- Landed trades the staging rule rejects, with the first rule each fails.
WITH reasons AS (
    SELECT trade_id, ticker, action, price, volume, bid, ask, spread, trader_id, trader_type, order_type, execution_latency_ms, session, timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', ingested_at) AS ingested_at,
        CASE WHEN trade_id IS NULL THEN 'trade_id_null'
            WHEN ticker IS NULL THEN 'ticker_null'
            WHEN NOT coalesce(price > 0, false) THEN 'price_not_positive'
            WHEN NOT coalesce(volume > 0, false) THEN 'volume_not_positive' END AS reason
    FROM raw_trades
)
SELECT * FROM reasons WHERE reason IS NOT NULL
