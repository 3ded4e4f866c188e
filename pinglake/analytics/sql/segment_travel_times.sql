SELECT
    from_station, to_station, periodo_dia, count(*) AS legs,
    avg(elapsed) AS mean_seconds, median(elapsed) AS median_seconds, max(elapsed) AS max_seconds
FROM ${station_legs} JOIN ${day_periods} ON hora = hour(departed_at)
GROUP BY ALL
