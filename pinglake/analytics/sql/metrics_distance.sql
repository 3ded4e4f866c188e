WITH spans AS (
    SELECT data_gps AS data, linha, periodo_dia, id_veiculo, max(hodometro) - min(hodometro) AS km
    FROM ${valid_pings}
    GROUP BY ALL
)
SELECT
    data, linha, periodo_dia,
    count(km) AS vehicles_measured, sum(km) AS distance_km, max(km) AS longest_km
FROM spans
GROUP BY ALL
