SELECT
    data_gps AS data, linha, periodo_dia,
    count(ignicao) AS pings_known,
    count(*) FILTER (ignicao = 1) AS pings_on,
    count(DISTINCT id_veiculo) FILTER (ignicao IS NOT NULL) AS vehicles_known,
    count(DISTINCT id_veiculo) FILTER (ignicao = 1) AS vehicles_on,
    100 * pings_on / nullif(pings_known, 0) AS pct_pings_on,
    100 * vehicles_on / nullif(vehicles_known, 0) AS pct_vehicles_on
FROM ${valid_pings}
GROUP BY 1, 2, 3
