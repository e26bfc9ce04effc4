-- First ticker whose keyword is a substring of the lower-cased title, else GENERAL.
SELECT raw_id, title, CASE
        WHEN lower(title) LIKE '%apple%' OR lower(title) LIKE '%iphone%' OR lower(title) LIKE '%ipad%' OR lower(title) LIKE '%mac%'
            OR lower(title) LIKE '%tim cook%' THEN 'AAPL'
        WHEN lower(title) LIKE '%tesla%' OR lower(title) LIKE '%elon musk%' OR lower(title) LIKE '%electric vehicle%'
            OR lower(title) LIKE '%ev%' THEN 'TSLA'
        WHEN lower(title) LIKE '%microsoft%' OR lower(title) LIKE '%azure%' OR lower(title) LIKE '%openai%' OR lower(title) LIKE '%copilot%'
            OR lower(title) LIKE '%bing%' THEN 'MSFT'
        WHEN lower(title) LIKE '%google%' OR lower(title) LIKE '%alphabet%' OR lower(title) LIKE '%gemini%' OR lower(title) LIKE '%deepmind%'
            OR lower(title) LIKE '%waymo%' THEN 'GOOGL'
        WHEN lower(title) LIKE '%amazon%' OR lower(title) LIKE '%aws%' OR lower(title) LIKE '%bezos%' OR lower(title) LIKE '%prime%' THEN 'AMZN'
        WHEN lower(title) LIKE '%nvidia%' OR lower(title) LIKE '%jensen huang%' OR lower(title) LIKE '%gpu%' OR lower(title) LIKE '%cuda%'
            OR lower(title) LIKE '%chips%' THEN 'NVDA'
        WHEN lower(title) LIKE '%s&p%' OR lower(title) LIKE '%federal reserve%' OR lower(title) LIKE '%fed%' OR lower(title) LIKE '%inflation%'
            OR lower(title) LIKE '%interest rate%' OR lower(title) LIKE '%market%' THEN 'SPY'
        WHEN lower(title) LIKE '%meta%' OR lower(title) LIKE '%facebook%' OR lower(title) LIKE '%instagram%' OR lower(title) LIKE '%whatsapp%'
            OR lower(title) LIKE '%zuckerberg%' OR lower(title) LIKE '%llama%' THEN 'META'
        ELSE 'GENERAL'
    END AS ticker
FROM raw_headlines WHERE title IS NOT NULL
