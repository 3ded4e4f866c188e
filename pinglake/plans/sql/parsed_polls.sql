-- Polls with their status and, where readable, their list of vehicles.
WITH bodies AS (
    SELECT *, if(fetch_error IS NULL AND json_valid(payload), payload, NULL)::JSON AS body
    FROM feed_polls
), lists AS (
    SELECT *, if(json_type(body) = 'OBJECT', body -> 'veiculos', body) AS listed FROM bodies
), checked AS (
    SELECT *, CASE
        WHEN json_type(listed) = 'ARRAY'
            AND len([t FOR t IN json_type(listed, '$[*]') IF t <> 'OBJECT']) = 0
        THEN json_extract(listed, '$[*]') END AS entries
    FROM lists
)
SELECT
    poll_id, collector_id, timestamp_captura,
    CASE
        WHEN fetch_error IS NOT NULL OR payload IS NULL THEN 'failed'
        WHEN entries IS NULL THEN 'malformed'
        WHEN len(entries) = 0 THEN 'empty'
        ELSE 'usable'
    END AS status,
    CASE WHEN entries IS NOT NULL THEN if(json_type(body) = 'OBJECT', 'wrapped', 'bare') END
        AS shape,
    entries
FROM checked
