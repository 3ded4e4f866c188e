SELECT
    ['data+linha+periodo_dia', 'data+linha', 'data+periodo_dia', 'data', 'linha+periodo_dia',
     'linha', 'periodo_dia', 'total'][grouping(data_gps, linha, periodo_dia) + 1] AS grain,
    data_gps AS data, linha, periodo_dia,
    count(*) AS pings,
    count(DISTINCT id_veiculo) AS vehicles,
    avg(velocidade) AS mean_speed,
    avg(delay_segundos) AS mean_delay,
    100 * count(*) FILTER (velocidade = 0) / count(*) AS pct_stopped
FROM ${valid_pings}
GROUP BY CUBE (data_gps, linha, periodo_dia)
HAVING count(*) > 0
