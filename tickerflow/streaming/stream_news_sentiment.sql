-- Hourly sentiment per ticker over each article's first scoring that passes the staging rules.
WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at, sentiment_score DESC, headline) AS rn
    FROM raw_news WHERE article_id IS NOT NULL
),
counted AS (
    SELECT
        upper(ticker) AS ticker,
        CAST(timezone('UTC', published_at) AS DATE) AS news_date,
        CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS news_hour,
        lower(sentiment) AS sentiment, sentiment_score,
        CASE WHEN sentiment = 'positive' THEN 1 WHEN sentiment = 'negative' THEN -1 ELSE 0 END AS sentiment_numeric
    FROM firsts
    WHERE rn = 1 AND headline IS NOT NULL AND sentiment_score >= 0.5
)
SELECT
    ticker, news_date, news_hour,
    avg(sentiment_numeric) AS avg_sentiment,
    CAST(sum(CAST(sentiment_score AS DECIMAL(28, 4))) AS DOUBLE) / CAST(count(sentiment_score) AS DOUBLE)
        AS avg_sentiment_score,
    CAST(count(CASE WHEN sentiment = 'positive' THEN 1 END) AS BIGINT) AS positive_count,
    CAST(count(CASE WHEN sentiment = 'negative' THEN 1 END) AS BIGINT) AS negative_count,
    CAST(count(CASE WHEN sentiment = 'neutral' THEN 1 END) AS BIGINT) AS neutral_count,
    CAST(count(*) AS BIGINT) AS total_articles
FROM counted GROUP BY ticker, news_date, news_hour
