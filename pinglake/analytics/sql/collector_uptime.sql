WITH polls AS (
    SELECT
        *, timestamp_captura::DATE AS capture_date,
        epoch(timestamp_captura - lag(timestamp_captura) OVER (
            PARTITION BY collector_id, timestamp_captura::DATE, status ORDER BY timestamp_captura))
            AS gap
    FROM ${poll_status} LEFT JOIN (SELECT poll_id, outcome FROM ${poll_batches}) USING (poll_id)
)
SELECT
    collector_id, capture_date,
    count(*) AS polls,
    count(*) FILTER (status = 'usable') AS usable,
    count(*) FILTER (status = 'empty') AS empty,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (outcome = 'expired') AS expired,
    count(DISTINCT date_trunc('minute', timestamp_captura)) FILTER (status = 'usable')
        AS minutes_covered,
    max(gap) FILTER (status = 'usable') AS longest_gap_seconds
FROM polls
GROUP BY ALL
