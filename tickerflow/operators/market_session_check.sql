-- Trades whose stored session, lower-cased, differs from the UTC-hour session.
WITH sessions AS (
    SELECT trade_id, ticker, timezone('UTC', event_timestamp) AS event_timestamp, session,
        CASE WHEN hour(timezone('UTC', event_timestamp)) BETWEEN 4 AND 8 THEN 'pre_market'
            WHEN hour(timezone('UTC', event_timestamp)) BETWEEN 9 AND 15 THEN 'regular'
            ELSE 'after_hours' END AS expected_session
    FROM raw_trades WHERE event_timestamp IS NOT NULL
)
SELECT * FROM sessions WHERE lower(session) IS DISTINCT FROM expected_session
