SELECT
    id_veiculo, timestamp_gps, record_id, linha, latitude, longitude, velocidade, ignicao, loaded_at
FROM ${finite_pings}
WHERE id_veiculo IS NOT NULL
    AND latitude BETWEEN -23.1 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
    AND abs(epoch(loaded_at - timestamp_gps)) <= 1200
QUALIFY row_number() OVER (PARTITION BY id_veiculo, timestamp_gps ORDER BY loaded_at, record_id) = 1
