-- What remains of a relation `metrics` when each run upserts only its newer groups.
-- A run always takes its newest group if any, so the stored maximum is that of all earlier runs.
WITH thresholds AS (
    SELECT run, max(max(etl_update_date)) OVER (
        ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS threshold
    FROM metrics
    GROUP BY run
)
SELECT metrics.*
FROM metrics JOIN thresholds USING (run)
WHERE threshold IS NULL OR etl_update_date > threshold
QUALIFY row_number() OVER (PARTITION BY data, linha, periodo_dia ORDER BY run DESC) = 1
