WITH track AS ${valid_pings}, steps AS ${steps_of_track}
SELECT
    id_veiculo, timestamp_gps, 'gap' AS fault, earlier.timestamp_gps AS previous_at,
    elapsed AS amount
FROM steps WHERE elapsed > 600 AND earlier.data_gps = data_gps
UNION ALL
SELECT id_veiculo, timestamp_gps, 'jump', earlier.timestamp_gps, km / elapsed * 3600
FROM steps WHERE km / elapsed * 3600 > 150
UNION ALL
SELECT
    id_veiculo, timestamp_gps, 'odometer_back', earlier.timestamp_gps, earlier.hodometro - hodometro
FROM steps WHERE hodometro < earlier.hodometro
