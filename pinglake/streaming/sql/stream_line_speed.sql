SELECT
    time_bucket(INTERVAL 10 MINUTE, timestamp_gps) - to_minutes(back) AS window_start,
    linha, count(*) AS pings, count(DISTINCT id_veiculo) AS vehicles,
    count(*) FILTER (velocidade = 0) AS stopped, avg(velocidade) AS mean_speed
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ${stream_fresh_pings})
GROUP BY ALL
