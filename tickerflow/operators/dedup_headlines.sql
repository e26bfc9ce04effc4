-- One landed row per story url, its first sync; rows without url stay.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY extracted_at, raw_id) AS rn,
        count(*) OVER (PARTITION BY url) AS landings
    FROM raw_headlines WHERE url IS NOT NULL
)
SELECT raw_id, title, source, author, description, url, url_to_image, timezone('UTC', published_at) AS published_at,
    content, timezone('UTC', extracted_at) AS extracted_at, CAST(landings AS BIGINT) AS landings
FROM ranked WHERE rn = 1
UNION ALL
SELECT raw_id, title, source, author, description, url, url_to_image, timezone('UTC', published_at),
    content, timezone('UTC', extracted_at), CAST(1 AS BIGINT)
FROM raw_headlines WHERE url IS NULL
