-- The base rules over a relation `staged`, separately per `run`. The highest `tie` wins a draw.
SELECT
    id_veiculo, linha, placa, latitude, longitude, velocidade, direcao, sentido, vista,
    latitude BETWEEN -23.1 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1 AS coordenadas_validas,
    timestamp_gps,
    (epoch_us(etl_update_date) - epoch_us(timestamp_gps)) // 1000000 AS delay_segundos,
    ignicao, hodometro, capacidade_pe, capacidade_sentado,
    capacidade_pe + capacidade_sentado AS capacidade_total,
    id_migracao_trajeto,
    CASE
        WHEN velocidade IS NULL OR velocidade < 0 THEN 'desconhecido'
        ELSE ['parado', 'lento', 'moderado', 'rapido'][
            1 + (velocidade > 0)::INT + (velocidade > 20)::INT + (velocidade > 60)::INT]
    END AS categoria_velocidade,
    timestamp_gps::DATE AS data_gps,
    hora AS hora_gps,
    dayofweek(timestamp_gps) + 1 AS dia_semana,
    dayname(timestamp_gps) AS nome_dia_semana,
    periodo_dia, etl_update_date, run, tie
FROM staged
JOIN ${day_periods} ON hora = hour(timestamp_gps)
WHERE COLUMNS(['id_veiculo', 'latitude', 'longitude']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run, id_veiculo, timestamp_gps ORDER BY etl_update_date DESC NULLS LAST, tie DESC
) = 1
