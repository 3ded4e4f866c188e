SELECT
    id_veiculo, etl_update_date::DATE AS capture_date, count(*) AS pings,
    min(delay_segundos) AS min_delay,
    median(delay_segundos) AS median_delay,
    max(delay_segundos) AS max_delay,
    count(*) FILTER (delay_segundos < 0) AS ahead_pings,
    count(*) FILTER (delay_segundos > 600) AS late_pings
FROM ${base_build}
WHERE etl_update_date IS NOT NULL
GROUP BY ALL
