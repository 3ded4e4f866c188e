WITH segments AS (
    SELECT
        linha, longitude * 102430 AS x, latitude * 111195 AS y,
        coalesce(lead(x) OVER route - x, 0) AS dx, coalesce(lead(y) OVER route - y, 0) AS dy
    FROM line_stops JOIN stations USING (station_id)
    WINDOW route AS (PARTITION BY linha ORDER BY stop_seq)
), measured AS (
    SELECT
        *, longitude * 102430 - x AS px, latitude * 111195 - y AS py,
        if(dx = 0 AND dy = 0, 0, greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy))))
            AS along
    FROM ${valid_pings} JOIN segments USING (linha)
)
SELECT
    id_veiculo, timestamp_gps, linha, latitude, longitude,
    min(sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)) AS distance_m
FROM measured
GROUP BY ALL
HAVING distance_m > 150
