-- Cleaned scored news: confident rows, normalised case, space-trimmed headline, polarity from the raw label.
SELECT
    article_id,
    upper(ticker) AS ticker,
    trim(headline, ' ') AS headline,
    source AS news_source,
    lower(sentiment) AS sentiment,
    sentiment_score,
    timezone('UTC', published_at) AS published_at,
    timezone('UTC', ingested_at) AS ingested_at,
    CAST(timezone('UTC', published_at) AS DATE) AS news_date,
    CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS news_hour,
    CAST(CASE WHEN sentiment = 'positive' THEN 1 WHEN sentiment = 'negative' THEN -1 ELSE 0 END AS INTEGER)
        AS sentiment_numeric
FROM raw_news
WHERE article_id IS NOT NULL AND headline IS NOT NULL AND sentiment_score >= 0.5
