WITH shifted AS (
    SELECT
        * EXCLUDE (data_gps, periodo_dia),
        timezone('America/Sao_Paulo', timezone('UTC', timestamp_gps)) AS wall_time
    FROM ${kept_records}
), base AS (
    SELECT *, wall_time::DATE AS data_gps FROM shifted JOIN ${day_periods} ON hora = hour(wall_time)
)
SELECT * EXCLUDE (run) FROM ${metrics_of_base}
