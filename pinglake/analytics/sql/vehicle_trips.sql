WITH track AS (
    FROM ${normalised_pings}
    WHERE coordenadas_validas AND linha IS NOT NULL AND direction IS NOT NULL
), numbered AS (
    SELECT
        *,
        if(elapsed <= 600 AND earlier.linha = linha AND earlier.direction = direction, 0, 1)
            AS opens,
        sum(opens) OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps)::BIGINT AS trip_no
    FROM ${steps_of_track}
)
SELECT
    id_veiculo, trip_no, linha, direction AS sentido,
    min(timestamp_gps) AS started_at, max(timestamp_gps) AS ended_at, count(*) AS pings,
    sum(if(opens = 1, 0, km)) AS distance_km, avg(velocidade) AS mean_speed
FROM numbered
GROUP BY ALL
