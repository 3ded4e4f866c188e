WITH arrivals AS (
    SELECT *, epoch(arrived_at - lag(arrived_at) OVER (
        PARTITION BY arrived_at::DATE, linha, sentido, station_id ORDER BY arrived_at)) AS headway
    FROM ${visits_with_direction}
    WHERE linha IS NOT NULL AND sentido IS NOT NULL
)
SELECT
    arrived_at::DATE AS data, linha, sentido, station_id, count(*) AS arrivals,
    avg(headway) AS mean_headway, max(headway) AS max_headway,
    count(*) FILTER (headway < 120) AS bunched
FROM arrivals
GROUP BY ALL
