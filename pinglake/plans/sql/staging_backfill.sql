SELECT
    * EXCLUDE (folder_date, landed_at),
    coalesce(etl_update_date::DATE, folder_date) AS capture_date
FROM ${staged_files}
