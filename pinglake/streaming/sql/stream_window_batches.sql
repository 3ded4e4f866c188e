SELECT
    collector_id,
    time_bucket(INTERVAL 10 MINUTE, timestamp_captura) AS window_start,
    strftime(window_start, '%Y%m%d_%H%M%S') AS batch_stamp,
    * EXCLUDE (collector_id, pos)
FROM ${poll_flatten}
QUALIFY row_number() OVER (
    PARTITION BY collector_id, window_start, id_veiculo, timestamp_gps
    ORDER BY timestamp_captura DESC, poll_id DESC) = 1
