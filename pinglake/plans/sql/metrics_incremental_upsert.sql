WITH staged AS (
    SELECT *, unnest(range(load_no, 4)) AS run, record_id AS tie FROM ${numbered_loads}
), base AS ${base_of_staged}, metrics AS ${metrics_of_base}
SELECT * EXCLUDE (run), run::INT AS run_no FROM ${upserted_groups}
