SELECT
    date_trunc('hour', loaded_at) AS load_hour,
    count(*) AS rows_loaded,
    count(*) - count(id_veiculo) AS null_id_veiculo,
    count(*) - count(latitude) AS null_latitude,
    count(*) - count(longitude) AS null_longitude,
    count(*) - count(timestamp_gps) AS null_timestamp_gps,
    count(*) - count(etl_update_date) AS null_etl_update_date,
    count(*) FILTER (id_veiculo IS NULL OR latitude + longitude IS NULL
        OR etl_update_date - timestamp_gps IS NULL) AS failing_rows,
    count(*) FILTER (epoch(loaded_at - etl_update_date) > 1200) AS late_rows
FROM ${finite_pings}
GROUP BY ALL
