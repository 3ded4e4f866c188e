SELECT
    id_veiculo, timestamp_gps,
    count(*) AS copies,
    count(DISTINCT record_id) AS records,
    count(DISTINCT etl_update_date) AS captures,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (record_id, etl_update_date, loaded_at)))) AS versions,
    min(etl_update_date) AS first_capture,
    max(etl_update_date) AS last_capture
FROM ${finite_pings}
WHERE id_veiculo IS NOT NULL AND timestamp_gps IS NOT NULL
GROUP BY 1, 2
HAVING copies > 1
