SELECT
    file_id,
    count(record_no) AS staged_rows,
    (SELECT count(*) FROM ${csv_records} AS r
        WHERE r.file_id = l.file_id AND r.record_no > 0 AND NOT is_good) AS bad_records,
    count(*) FILTER (id_veiculo IS NOT NULL AND timestamp_gps IS NOT NULL
        AND latitude + longitude IS NOT NULL) AS complete_rows,
    min(etl_update_date) AS first_capture,
    max(etl_update_date) AS last_capture
FROM landing_files AS l LEFT JOIN ${staged_files} USING (file_id)
GROUP BY file_id
