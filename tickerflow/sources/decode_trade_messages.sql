-- Typed trades of the good topic messages: valid UTF-8, one JSON object, all 14 keys, each value
-- null or of its JSON type (integral numbers for bigints), event time ISO-8601 with an offset or Z.
WITH msgs AS (
    SELECT msg_partition, msg_offset, msg_timestamp, payload, try(decode(payload)) AS txt
    FROM trade_messages
),
docs AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc
    FROM msgs
),
kinds AS (
    SELECT *,
        json_type(doc, '$.trade_id') AS k_trade_id, json_type(doc, '$.ticker') AS k_ticker,
        json_type(doc, '$.action') AS k_action, json_type(doc, '$.price') AS k_price,
        json_type(doc, '$.volume') AS k_volume, json_type(doc, '$.bid') AS k_bid, json_type(doc, '$.ask') AS k_ask,
        json_type(doc, '$.spread') AS k_spread, json_type(doc, '$.trader_id') AS k_trader_id,
        json_type(doc, '$.trader_type') AS k_trader_type, json_type(doc, '$.order_type') AS k_order_type,
        json_type(doc, '$.execution_latency_ms') AS k_latency, json_type(doc, '$.session') AS k_session,
        json_type(doc, '$.event_timestamp') AS k_ts,
        try_strptime(regexp_replace(json_extract_string(doc, '$.event_timestamp'), 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS ts
    FROM docs
),
judged AS (
    SELECT *,
        CASE
            WHEN payload IS NULL THEN 'bad_json'
            WHEN txt IS NULL THEN 'bad_encoding'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN k_trade_id IS NULL OR k_ticker IS NULL OR k_action IS NULL OR k_price IS NULL OR k_volume IS NULL
                OR k_bid IS NULL OR k_ask IS NULL OR k_spread IS NULL OR k_trader_id IS NULL
                OR k_trader_type IS NULL OR k_order_type IS NULL OR k_latency IS NULL OR k_session IS NULL
                OR k_ts IS NULL THEN 'missing_key'
            WHEN NOT (k_trade_id IN ('VARCHAR', 'NULL') AND k_ticker IN ('VARCHAR', 'NULL')
                AND k_action IN ('VARCHAR', 'NULL') AND k_trader_id IN ('VARCHAR', 'NULL')
                AND k_trader_type IN ('VARCHAR', 'NULL') AND k_order_type IN ('VARCHAR', 'NULL')
                AND k_session IN ('VARCHAR', 'NULL') AND k_ts IN ('VARCHAR', 'NULL')
                AND k_price IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
                AND k_bid IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
                AND k_ask IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
                AND k_spread IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
                AND (k_volume IN ('UBIGINT', 'BIGINT', 'NULL') OR (k_volume = 'DOUBLE'
                    AND CAST(json_extract(doc, '$.volume') AS DOUBLE) = floor(CAST(json_extract(doc, '$.volume') AS DOUBLE))))
                AND (k_latency IN ('UBIGINT', 'BIGINT', 'NULL') OR (k_latency = 'DOUBLE'
                    AND CAST(json_extract(doc, '$.execution_latency_ms') AS DOUBLE)
                        = floor(CAST(json_extract(doc, '$.execution_latency_ms') AS DOUBLE)))))
                THEN 'wrong_type'
            WHEN k_ts <> 'NULL' AND ts IS NULL THEN 'bad_timestamp'
        END AS reason
    FROM kinds
)
SELECT
    msg_partition, msg_offset,
    json_extract_string(doc, '$.trade_id') AS trade_id,
    json_extract_string(doc, '$.ticker') AS ticker,
    json_extract_string(doc, '$.action') AS action,
    CASE WHEN k_price <> 'NULL' THEN CAST(json_extract(doc, '$.price') AS DOUBLE) END AS price,
    CASE WHEN k_volume IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(doc, '$.volume') AS BIGINT)
        WHEN k_volume = 'DOUBLE' THEN CAST(CAST(json_extract(doc, '$.volume') AS DOUBLE) AS BIGINT) END AS volume,
    CASE WHEN k_bid <> 'NULL' THEN CAST(json_extract(doc, '$.bid') AS DOUBLE) END AS bid,
    CASE WHEN k_ask <> 'NULL' THEN CAST(json_extract(doc, '$.ask') AS DOUBLE) END AS ask,
    CASE WHEN k_spread <> 'NULL' THEN CAST(json_extract(doc, '$.spread') AS DOUBLE) END AS spread,
    json_extract_string(doc, '$.trader_id') AS trader_id,
    json_extract_string(doc, '$.trader_type') AS trader_type,
    json_extract_string(doc, '$.order_type') AS order_type,
    CASE WHEN k_latency IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(doc, '$.execution_latency_ms') AS BIGINT)
        WHEN k_latency = 'DOUBLE' THEN CAST(CAST(json_extract(doc, '$.execution_latency_ms') AS DOUBLE) AS BIGINT)
        END AS execution_latency_ms,
    json_extract_string(doc, '$.session') AS session,
    timezone('UTC', ts) AS event_timestamp
FROM judged
WHERE reason IS NULL
