WITH text AS ${csv_realign_by_header},
staged AS (SELECT *, 1 AS run, [file_id, record_no] AS tie FROM ${lenient_of_text}),
base AS ${base_of_staged}
SELECT * EXCLUDE (run) FROM ${metrics_of_base}
