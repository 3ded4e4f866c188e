-- The typed good records of all landed files, with their file's folder date and landing time.
WITH raw AS ${csv_scan}
SELECT typed.*, strptime(file_path[9:18], '%Y/%m/%d')::DATE AS folder_date, landed_at
FROM ${typed_of_raw} AS typed JOIN landing_files USING (file_id)
