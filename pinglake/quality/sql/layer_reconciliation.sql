WITH classed AS (
    SELECT
        loaded_at::DATE AS load_date,
        CASE
            WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeated'
            WHEN reason LIKE 'missing%' THEN 'incomplete'
            WHEN reason = 'superseded' THEN reason
            ELSE if(coordenadas_validas, 'counted', 'outside_box')
        END AS class
    FROM staged_pings
    LEFT JOIN ${base_rejects} USING (record_id)
    LEFT JOIN ${kept_records} ON tie = record_id
)
SELECT
    load_date,
    count(*) AS staged_rows,
    count(*) FILTER (class = 'repeated') AS repeated,
    count(*) FILTER (class = 'incomplete') AS incomplete,
    count(*) FILTER (class = 'superseded') AS superseded,
    count(*) FILTER (class = 'outside_box') AS outside_box,
    count(*) FILTER (class = 'counted') AS counted
FROM classed
GROUP BY load_date
