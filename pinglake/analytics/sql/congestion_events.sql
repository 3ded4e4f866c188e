WITH moving AS (
    SELECT
        *, floor(epoch(timestamp_gps) / 600)::BIGINT AS t,
        floor(latitude * 200)::BIGINT AS y, floor(longitude * 200)::BIGINT AS x
    FROM ${valid_pings}
    WHERE velocidade > 0
), cells AS (
    SELECT t, y, x FROM moving GROUP BY ALL HAVING avg((velocidade <= 20)::INT) > 0.5
)
SELECT
    epoch_ms(lowest[1] * 600000) AS started_at, lowest[2] AS cell_y, lowest[3] AS cell_x,
    epoch_ms((max(t) + 1) * 600000) AS ended_at, count(DISTINCT [t, y, x]) AS blocks,
    count(*) AS pings, count(DISTINCT id_veiculo) AS vehicles
FROM moving JOIN ${groups_of_cells} USING (t, y, x)
GROUP BY lowest
