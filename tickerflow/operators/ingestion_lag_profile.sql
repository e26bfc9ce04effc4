-- Row counts and arrival lag per upper-cased ticker and UTC event hour.
WITH lagged AS (
    SELECT
        upper(ticker) AS ticker,
        CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
        CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS event_hour,
        epoch_us(ingested_at) - epoch_us(event_timestamp) AS lag_us
    FROM raw_trades
    WHERE event_timestamp IS NOT NULL
)
SELECT
    ticker, event_date, event_hour,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(CASE WHEN lag_us > 60000000 THEN 1 END) AS BIGINT) AS late_rows,
    CAST(count(CASE WHEN lag_us > 3600000000 THEN 1 END) AS BIGINT) AS very_late_rows,
    CAST(sum(lag_us) AS DOUBLE) / CAST(count(lag_us) AS DOUBLE) / 1e6 AS mean_lag_seconds,
    CAST(max(lag_us) AS DOUBLE) / 1e6 AS max_lag_seconds
FROM lagged GROUP BY ticker, event_date, event_hour
