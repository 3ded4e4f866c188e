-- Station visits with the normalised direction of their first ping.
WITH pings AS (FROM ${normalised_pings} WHERE coordenadas_validas), distances AS (
    SELECT id_veiculo, timestamp_gps, station_id, 2 * 6371000 * asin(sqrt(
        sin(radians(p.latitude - s.latitude) / 2) ** 2
        + cos(radians(p.latitude)) * cos(radians(s.latitude))
            * sin(radians(p.longitude - s.longitude) / 2) ** 2)) AS metres
    FROM pings AS p
    JOIN stations AS s ON s.latitude BETWEEN p.latitude - 0.002 AND p.latitude + 0.002
), nearest AS (
    SELECT id_veiculo, timestamp_gps, first(station_id ORDER BY metres, station_id) AS station_id
    FROM distances
    WHERE metres <= 100
    GROUP BY 1, 2
), track AS (
    FROM pings LEFT JOIN nearest USING (id_veiculo, timestamp_gps)
), numbered AS (
    SELECT *, sum(if(elapsed <= 600 AND earlier.station_id = station_id, 0, 1))
        OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps) AS run_no
    FROM ${steps_of_track}
)
SELECT
    id_veiculo, min(timestamp_gps) AS arrived_at, max(timestamp_gps) AS left_at, station_id,
    first(linha ORDER BY timestamp_gps) AS linha, count(*) AS pings,
    first(direction ORDER BY timestamp_gps) AS sentido
FROM numbered
WHERE station_id IS NOT NULL
GROUP BY id_veiculo, run_no, station_id
