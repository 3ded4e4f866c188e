SELECT
    linha, dia_semana, hora_gps,
    count(*) - count(speed) AS stopped, count(speed) AS moving, avg(speed) AS mean_speed,
    quantile_cont(speed, 0.15) AS p15, median(speed) AS p50, quantile_cont(speed, 0.85) AS p85
FROM (SELECT *, nullif(velocidade, 0) AS speed FROM ${valid_pings} WHERE velocidade >= 0)
GROUP BY ALL
