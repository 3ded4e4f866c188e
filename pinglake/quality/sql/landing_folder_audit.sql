SELECT
    file_id,
    strptime(file_path[9:18], '%Y/%m/%d')::DATE AS folder_date,
    strftime(landed_at - INTERVAL 3 HOUR, 'staging/%Y/%m/%d') AS run_folder,
    CASE
        WHEN run_folder = file_path[:18] THEN 'on_time'
        WHEN run_folder < file_path[:18] THEN 'early'
        ELSE 'missed'
    END AS timing,
    CASE timing
        WHEN 'on_time' THEN 0
        WHEN 'early' THEN date_sub('second', landed_at, folder_date + INTERVAL 3 HOUR)
    END AS wait_seconds
FROM landing_files
