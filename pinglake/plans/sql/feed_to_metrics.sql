WITH raw AS ${collect_polls_to_csv},
staged AS (SELECT *, 1 AS run, batch_id AS tie FROM ${typed_of_raw}),
base AS ${base_of_staged}
SELECT * EXCLUDE (run) FROM ${metrics_of_base}
