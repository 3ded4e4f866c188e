WITH touched AS (
    SELECT timestamp_gps::DATE AS data, max(load_no) AS load_no
    FROM ${numbered_loads}
    WHERE COLUMNS(['id_veiculo', 'latitude', 'longitude']) IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM ${service_metrics} JOIN touched USING (data)
