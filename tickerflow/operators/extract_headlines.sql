-- The scorer's four columns of every headline with a title.
SELECT raw_id, title, source.name AS source_name, timezone('UTC', published_at) AS published_at
FROM raw_headlines WHERE title IS NOT NULL
