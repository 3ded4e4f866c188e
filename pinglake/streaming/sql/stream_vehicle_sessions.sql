WITH track AS ${stream_fresh_pings}, numbered AS (
    SELECT *, sum(if(elapsed <= 600, 0, 1)) OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps)
        AS session_no
    FROM ${steps_of_track}
)
SELECT
    id_veiculo, min(timestamp_gps) AS started_at, max(timestamp_gps) AS ended_at, count(*) AS pings,
    count(*) FILTER (velocidade > 0) AS moving_pings, max(velocidade) AS top_speed
FROM numbered
GROUP BY id_veiculo, session_no
