-- Scored rows whose stored ticker differs from the current keyword rule.
WITH tagged AS (
    SELECT article_id, timezone('UTC', ingested_at) AS ingested_at, headline, ticker,
    CASE
        WHEN lower(headline) LIKE '%apple%' OR lower(headline) LIKE '%iphone%' OR lower(headline) LIKE '%ipad%' OR lower(headline) LIKE '%mac%'
            OR lower(headline) LIKE '%tim cook%' THEN 'AAPL'
        WHEN lower(headline) LIKE '%tesla%' OR lower(headline) LIKE '%elon musk%' OR lower(headline) LIKE '%electric vehicle%'
            OR lower(headline) LIKE '%ev%' THEN 'TSLA'
        WHEN lower(headline) LIKE '%microsoft%' OR lower(headline) LIKE '%azure%' OR lower(headline) LIKE '%openai%' OR lower(headline) LIKE '%copilot%'
            OR lower(headline) LIKE '%bing%' THEN 'MSFT'
        WHEN lower(headline) LIKE '%google%' OR lower(headline) LIKE '%alphabet%' OR lower(headline) LIKE '%gemini%' OR lower(headline) LIKE '%deepmind%'
            OR lower(headline) LIKE '%waymo%' THEN 'GOOGL'
        WHEN lower(headline) LIKE '%amazon%' OR lower(headline) LIKE '%aws%' OR lower(headline) LIKE '%bezos%' OR lower(headline) LIKE '%prime%' THEN 'AMZN'
        WHEN lower(headline) LIKE '%nvidia%' OR lower(headline) LIKE '%jensen huang%' OR lower(headline) LIKE '%gpu%' OR lower(headline) LIKE '%cuda%'
            OR lower(headline) LIKE '%chips%' THEN 'NVDA'
        WHEN lower(headline) LIKE '%s&p%' OR lower(headline) LIKE '%federal reserve%' OR lower(headline) LIKE '%fed%' OR lower(headline) LIKE '%inflation%'
            OR lower(headline) LIKE '%interest rate%' OR lower(headline) LIKE '%market%' THEN 'SPY'
        WHEN lower(headline) LIKE '%meta%' OR lower(headline) LIKE '%facebook%' OR lower(headline) LIKE '%instagram%' OR lower(headline) LIKE '%whatsapp%'
            OR lower(headline) LIKE '%zuckerberg%' OR lower(headline) LIKE '%llama%' THEN 'META'
        ELSE 'GENERAL'
    END AS new_ticker
    FROM raw_news WHERE headline IS NOT NULL
)
SELECT * FROM tagged WHERE ticker IS DISTINCT FROM new_ticker
