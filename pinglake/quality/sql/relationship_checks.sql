WITH base AS ${base_build}, orphans AS (
    SELECT 'id_veiculo' AS column_name, id_veiculo AS orphan_value, timestamp_gps
    FROM base ANTI JOIN fleet_register USING (id_veiculo)
    UNION ALL
    SELECT 'linha', linha::VARCHAR, timestamp_gps
    FROM base ANTI JOIN line_stops USING (linha)
    WHERE linha IS NOT NULL
)
SELECT
    column_name, orphan_value,
    count(*) AS pings, min(timestamp_gps) AS first_seen, max(timestamp_gps) AS last_seen
FROM orphans
GROUP BY ALL
