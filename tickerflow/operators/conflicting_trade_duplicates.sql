-- trade_ids landed more than once in more than one version of their fields.
SELECT
    trade_id,
    CAST(count(*) AS BIGINT) AS copies,
    CAST(count(DISTINCT (ticker, action, price, volume, bid, ask, spread, trader_id, trader_type, order_type,
        execution_latency_ms, session, event_timestamp)) AS BIGINT) AS versions,
    CAST(count(DISTINCT price) AS BIGINT) AS prices,
    timezone('UTC', min(ingested_at)) AS first_ingested,
    timezone('UTC', max(ingested_at)) AS last_ingested
FROM raw_trades WHERE trade_id IS NOT NULL
GROUP BY trade_id
HAVING count(DISTINCT (ticker, action, price, volume, bid, ask, spread, trader_id, trader_type, order_type,
    execution_latency_ms, session, event_timestamp)) > 1
