WITH track AS ${valid_pings}, steps AS (
    SELECT *, earlier.data_gps = data_gps AND elapsed <= 600 AS counts FROM ${steps_of_track}
)
SELECT
    id_veiculo, data_gps,
    count(*) AS pings, count(DISTINCT linha) AS lines_served,
    min(timestamp_gps) AS first_seen, max(timestamp_gps) AS last_seen,
    sum(if(counts, elapsed, 0)) AS tracked_seconds,
    sum(if(counts AND velocidade = 0 AND earlier.velocidade = 0, elapsed, 0)) AS standing_seconds,
    sum(if(counts, km, 0)) AS gps_km
FROM steps
GROUP BY ALL
