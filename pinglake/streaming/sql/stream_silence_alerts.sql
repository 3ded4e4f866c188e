SELECT
    id_veiculo, timestamp_gps AS last_seen, linha, latitude, longitude,
    lead(timestamp_gps) OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps) AS resumed_at
FROM ${stream_fresh_pings}
QUALIFY ignicao = 1
    AND coalesce(resumed_at, max(timestamp_gps) OVER ()) > timestamp_gps + INTERVAL 600 SECOND
