WITH latest AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp_gps) AS window_start
    FROM ${valid_pings}
    QUALIFY timestamp_gps = max(timestamp_gps) OVER (PARTITION BY id_veiculo, window_start)
)
SELECT
    window_start, linha,
    count(*) AS vehicles,
    sum(capacidade_total)::BIGINT AS places,
    count(*) - count(capacidade_total) AS unknown_capacity,
    row_number() OVER (
        PARTITION BY linha, window_start::DATE ORDER BY count(*) DESC, window_start) = 1 AS is_peak
FROM latest
GROUP BY 1, 2
