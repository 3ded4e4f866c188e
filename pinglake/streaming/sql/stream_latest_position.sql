SELECT * EXCLUDE (record_id, loaded_at), count(*) OVER (PARTITION BY id_veiculo) AS pings
FROM ${stream_fresh_pings}
QUALIFY timestamp_gps = max(timestamp_gps) OVER (PARTITION BY id_veiculo)
