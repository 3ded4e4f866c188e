SELECT DISTINCT
    record_id,
    CASE
        WHEN s.id_veiculo IS NULL THEN 'missing_id_veiculo'
        WHEN s.latitude IS NULL THEN 'missing_latitude'
        WHEN s.longitude IS NULL THEN 'missing_longitude'
        WHEN s.timestamp_gps IS NULL THEN 'missing_timestamp_gps'
        ELSE 'superseded'
    END AS reason,
    if(reason = 'superseded', tie, NULL) AS kept_record_id,
    count(*) OVER (PARTITION BY record_id) AS copies
FROM ${finite_pings} AS s LEFT JOIN ${kept_records} AS k USING (id_veiculo, timestamp_gps)
WHERE record_id IS DISTINCT FROM tie
