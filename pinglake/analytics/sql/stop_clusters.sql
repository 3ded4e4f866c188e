WITH standing AS (
    SELECT *, 0 AS t, floor(latitude * 2000)::BIGINT AS y, floor(longitude * 2000)::BIGINT AS x
    FROM ${valid_pings}
    WHERE velocidade = 0
), cells AS (
    SELECT t, y, x FROM standing
    GROUP BY ALL
    HAVING count(*) >= greatest(2, (SELECT count(*) / 20000 FROM standing))
)
SELECT
    lowest[2] AS cell_y, lowest[3] AS cell_x, count(DISTINCT [y, x]) AS cells, count(*) AS pings,
    count(DISTINCT id_veiculo) AS vehicles, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM standing JOIN ${groups_of_cells} USING (t, y, x)
GROUP BY lowest
