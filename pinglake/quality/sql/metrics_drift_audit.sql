WITH stored AS (SELECT * EXCLUDE (run_no) FROM ${metrics_incremental_upsert})
SELECT
    coalesce(s.data, r.data) AS data,
    coalesce(s.linha, r.linha) AS linha,
    coalesce(s.periodo_dia, r.periodo_dia) AS periodo_dia,
    CASE
        WHEN s.data IS NULL THEN 'missing'
        WHEN r.data IS NULL THEN 'orphan'
        ELSE if(s IS DISTINCT FROM r, 'stale', 'equal')
    END AS state,
    s.total_registros AS stored_pings, r.total_registros AS rebuilt_pings,
    s.etl_update_date AS stored_etl, r.etl_update_date AS rebuilt_etl
FROM stored AS s
FULL JOIN ${service_metrics} AS r
    ON s.data = r.data AND s.linha IS NOT DISTINCT FROM r.linha AND s.periodo_dia = r.periodo_dia
