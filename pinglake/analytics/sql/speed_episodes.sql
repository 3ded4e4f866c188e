WITH track AS ${valid_pings}, numbered AS (
    SELECT *, sum(if(elapsed <= 600 AND earlier.categoria_velocidade = categoria_velocidade, 0, 1))
        OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps) AS run_no
    FROM ${steps_of_track}
)
SELECT
    id_veiculo, min(timestamp_gps) AS started_at, max(timestamp_gps) AS ended_at,
    categoria_velocidade, first(linha ORDER BY timestamp_gps) AS linha, count(*) AS pings,
    count(*) FILTER (ignicao = 1) AS ignition_on_pings, max(velocidade) AS top_speed
FROM numbered
WHERE categoria_velocidade IN ('parado', 'rapido')
GROUP BY id_veiculo, run_no, categoria_velocidade
HAVING count(*) > 1
