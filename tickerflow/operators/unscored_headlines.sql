-- Titled headlines whose id is no article id of the scored news.
SELECT raw_id, title, source.name AS source_name, timezone('UTC', published_at) AS published_at
FROM raw_headlines h
WHERE title IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw_news n WHERE n.article_id = h.raw_id)
