-- Per outlet: rows, stories, missing and removed titles, landing delay and span.
SELECT
    source.name AS source_name,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT url) AS BIGINT) AS stories,
    CAST(count(CASE WHEN title IS NULL THEN 1 END) AS BIGINT) AS null_titles,
    CAST(count(CASE WHEN title = '[Removed]' THEN 1 END) AS BIGINT) AS removed_titles,
    CAST(sum(epoch_us(extracted_at) - epoch_us(published_at)) AS DOUBLE)
        / CAST(count(epoch_us(extracted_at) - epoch_us(published_at)) AS DOUBLE) / 1e6 AS mean_delay_seconds,
    timezone('UTC', min(extracted_at)) AS first_landed,
    timezone('UTC', max(extracted_at)) AS last_landed
FROM raw_headlines GROUP BY source.name
