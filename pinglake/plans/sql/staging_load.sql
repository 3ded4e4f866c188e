SELECT * EXCLUDE (folder_date, landed_at)
FROM ${staged_files}
WHERE folder_date = '2024-02-29' AND landed_at <= '2024-03-01 02:30:00'
