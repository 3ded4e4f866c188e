-- Rides between a vehicle's consecutive visits at different stations.
SELECT
    id_veiculo, left_at AS departed_at, lead(arrived_at) OVER onward AS reached_at,
    station_id AS from_station, lead(station_id) OVER onward AS to_station,
    epoch(reached_at - left_at) AS elapsed
FROM ${station_visits}
WINDOW onward AS (PARTITION BY id_veiculo ORDER BY arrived_at)
QUALIFY from_station <> to_station AND elapsed <= 1800
