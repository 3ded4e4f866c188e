WITH staged AS (SELECT *, 1 AS run, [file_id, record_no] AS tie FROM ${staged_files}),
base AS ${base_of_staged}
SELECT * EXCLUDE (run) FROM ${metrics_of_base}
