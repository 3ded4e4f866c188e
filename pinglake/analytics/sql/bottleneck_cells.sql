WITH cells AS (
    SELECT
        periodo_dia,
        floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
        count(*) AS pings,
        count(DISTINCT id_veiculo) AS vehicles,
        count(*) FILTER (velocidade <= 20) AS slow_pings,
        slow_pings / pings AS slow_share,
        avg(velocidade) AS mean_speed
    FROM ${valid_pings}
    WHERE velocidade > 0
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
    PARTITION BY periodo_dia ORDER BY slow_share DESC, pings DESC, cell_y, cell_x) AS place
FROM cells
WHERE pings >= 10
UNION ALL
SELECT *, NULL FROM cells WHERE pings < 10
