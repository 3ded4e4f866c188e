SELECT
    file_id, file_path,
    first(file_id) OVER same_text AS original_id,
    first(file_path) OVER same_text AS original_path
FROM landing_files
WINDOW same_text AS (PARTITION BY csv_text ORDER BY landed_at, file_id)
QUALIFY file_id <> original_id
