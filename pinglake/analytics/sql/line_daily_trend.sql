WITH pings AS (SELECT *, data_gps AS data FROM ${valid_pings} WHERE linha IS NOT NULL), days AS (
    SELECT linha, data, count(DISTINCT id_veiculo) AS vehicles, avg(velocidade) AS mean_speed
    FROM pings
    GROUP BY ALL
)
SELECT
    linha, data, vehicles,
    vehicles - coalesce((SELECT vehicles FROM days WHERE linha = d.linha AND data = d.data - 1), 0)
        AS vehicles_change,
    mean_speed,
    (SELECT avg(velocidade) FROM pings WHERE linha = d.linha AND d.data - data BETWEEN 0 AND 6)
        AS mean_speed_7d,
    (SELECT 1 + count(*) FROM days WHERE data = d.data AND vehicles > d.vehicles) AS fleet_rank
FROM days AS d
