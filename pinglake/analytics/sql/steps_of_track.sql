-- Each row of a relation `track` with its vehicle's row before, and the seconds and km since then.
WITH paired AS (
    SELECT *, lag(track) OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps) AS earlier FROM track
)
SELECT
    *,
    epoch(timestamp_gps - earlier.timestamp_gps) AS elapsed,
    2 * 6371 * asin(sqrt(
        sin(radians(latitude - earlier.latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(earlier.latitude))
            * sin(radians(longitude - earlier.longitude) / 2) ** 2)) AS km
FROM paired
