WITH base AS ${kept_records}
SELECT * EXCLUDE (run) FROM ${metrics_of_base}
