WITH records AS (
    SELECT
        p.*, batch_id, batch_start,
        timezone('America/Sao_Paulo', timezone('UTC', timestamp_gps)) AS local_gps
    FROM ${poll_flatten} AS p JOIN ${poll_batches} AS b USING (poll_id)
    WHERE outcome = 'batched'
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, id_veiculo, timestamp_gps
        ORDER BY p.timestamp_captura DESC, poll_id DESC) = 1
)
SELECT
    collector_id, batch_id,
    strftime(batch_start, 'staging/%Y/%m/%d') AS folder,
    strftime(batch_start, '%Y%m%d_%H%M%S') AS batch_stamp,
    * EXCLUDE (poll_id, pos, collector_id, batch_id, batch_start, local_gps) REPLACE (
        replace(strftime(local_gps, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            || printf('%+03d:00', date_sub('hour', timestamp_gps, local_gps)) AS timestamp_gps,
        replace(strftime(timestamp_captura, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            AS timestamp_captura)
FROM records
