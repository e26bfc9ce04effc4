-- One row per article, its latest scoring, with the number of scorings.
WITH ranked AS (
    SELECT article_id, ticker, headline, source, timezone('UTC', published_at) AS published_at,
        timezone('UTC', ingested_at) AS ingested_at, sentiment, sentiment_score,
        row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC, sentiment_score DESC, headline ASC) AS rn,
        count(*) OVER (PARTITION BY article_id) AS scorings
    FROM raw_news WHERE article_id IS NOT NULL
)
SELECT article_id, ticker, headline, source, published_at, ingested_at, sentiment, sentiment_score,
    CAST(scorings AS BIGINT) AS scorings
FROM ranked WHERE rn = 1
