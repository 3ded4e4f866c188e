SELECT
    file_path[:18] AS folder,
    count(DISTINCT file_id) AS files,
    count(*) FILTER (record_no IS NULL) AS empty_files,
    count(*) FILTER (is_good) AS good_records,
    count(*) FILTER (is_good AND len(f) < 16) AS short_records,
    count(*) FILTER (is_good AND len(f) > 16) AS long_records,
    count(*) FILTER (NOT is_good) AS bad_records,
    bad_records <= 10000 AS within_budget
FROM landing_files LEFT JOIN (FROM ${csv_records} WHERE record_no > 0) USING (file_id)
GROUP BY 1
