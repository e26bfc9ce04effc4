-- Bars changed by trades landing over ten minutes late: on-time versus final values.
WITH priced AS (
    SELECT
        upper(ticker) AS ticker,
        date_trunc('minute', timezone('UTC', event_timestamp)) AS bar_timestamp,
        timezone('UTC', event_timestamp) AS ts, trade_id, price, volume,
        coalesce(epoch_us(ingested_at) - epoch_us(event_timestamp) > 600000000, false) AS is_late
    FROM raw_trades
    WHERE price > 0 AND volume > 0
),
final_close AS (
    SELECT DISTINCT ticker, bar_timestamp,
        last_value(price) OVER (PARTITION BY ticker, bar_timestamp ORDER BY ts, trade_id NULLS FIRST, price
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS close_final
    FROM priced
),
on_time_close AS (
    SELECT DISTINCT ticker, bar_timestamp,
        last_value(price) OVER (PARTITION BY ticker, bar_timestamp ORDER BY ts, trade_id NULLS FIRST, price
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS close_on_time
    FROM priced WHERE NOT is_late
),
totals AS (
    SELECT ticker, bar_timestamp,
        CAST(count(CASE WHEN is_late THEN 1 END) AS BIGINT) AS late_trades,
        CAST(count(CASE WHEN NOT is_late THEN 1 END) AS BIGINT) AS on_time_count,
        CAST(sum(CASE WHEN NOT is_late THEN CAST(price AS DECIMAL(18, 2)) * CAST(volume AS DECIMAL(20, 0)) END)
            AS DOUBLE) / CAST(sum(CASE WHEN NOT is_late THEN volume END) AS DOUBLE) AS vwap_on_time,
        CAST(sum(CAST(price AS DECIMAL(18, 2)) * CAST(volume AS DECIMAL(20, 0))) AS DOUBLE)
            / CAST(sum(volume) AS DOUBLE) AS vwap_final,
        CAST(sum(CASE WHEN NOT is_late THEN volume END) AS BIGINT) AS volume_on_time,
        CAST(sum(volume) AS BIGINT) AS volume_final
    FROM priced GROUP BY ticker, bar_timestamp
)
SELECT
    t.ticker, t.bar_timestamp, t.late_trades, t.on_time_count, o.close_on_time, f.close_final,
    t.vwap_on_time, t.vwap_final, t.volume_on_time, t.volume_final
FROM totals t
JOIN final_close f ON t.ticker IS NOT DISTINCT FROM f.ticker AND t.bar_timestamp = f.bar_timestamp
LEFT JOIN on_time_close o ON t.ticker IS NOT DISTINCT FROM o.ticker AND t.bar_timestamp = o.bar_timestamp
WHERE t.late_trades > 0
