WITH staged AS (
    SELECT *, folder_date AS run, [file_id, record_no] AS tie
    FROM ${staged_files}
    WHERE landed_at <= folder_date + INTERVAL '26:59:59'
), base AS ${base_of_staged}, metrics AS ${metrics_of_base}
SELECT * EXCLUDE (run), run AS folder_date FROM ${upserted_groups}
