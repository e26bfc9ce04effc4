-- Daily article counts and sentiment mix per ticker from confident news.
WITH stg_news AS (
    SELECT
        article_id, upper(ticker) AS ticker, trim(headline, ' ') AS headline, source AS news_source,
        lower(sentiment) AS sentiment, sentiment_score,
        timezone('UTC', published_at) AS published_at, timezone('UTC', ingested_at) AS ingested_at,
        CAST(timezone('UTC', published_at) AS DATE) AS news_date,
        CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS news_hour,
        CAST(CASE WHEN sentiment = 'positive' THEN 1 WHEN sentiment = 'negative' THEN -1 ELSE 0 END AS INTEGER)
            AS sentiment_numeric
    FROM raw_news
    WHERE article_id IS NOT NULL AND headline IS NOT NULL AND sentiment_score >= 0.5
)
SELECT
    ticker, news_date,
    CAST(count(*) AS BIGINT) AS articles,
    CAST(count(DISTINCT article_id) AS BIGINT) AS distinct_articles,
    100.0 * count(CASE WHEN sentiment = 'positive' THEN 1 END) / count(*) AS positive_pct,
    100.0 * count(CASE WHEN sentiment = 'negative' THEN 1 END) / count(*) AS negative_pct,
    100.0 * count(CASE WHEN sentiment = 'neutral' THEN 1 END) / count(*) AS neutral_pct,
    avg(sentiment_numeric) AS avg_sentiment,
    CAST(sum(CAST(sentiment_score AS DECIMAL(28, 4))) AS DOUBLE) / CAST(count(sentiment_score) AS DOUBLE)
        AS avg_confidence
FROM stg_news GROUP BY ticker, news_date
