SELECT
    file_id, record_no,
    f[1] AS id_veiculo, f[2] AS linha, f[3] AS latitude, f[4] AS longitude,
    f[5] AS timestamp_gps, f[6] AS velocidade, f[7] AS sentido, f[8] AS vista,
    f[9] AS placa, f[10] AS direcao, f[11] AS ignicao, f[12] AS hodometro,
    f[13] AS capacidade_pe, f[14] AS capacidade_sentado, f[15] AS id_migracao_trajeto,
    f[16] AS timestamp_captura
FROM ${csv_records}
WHERE record_no > 0 AND is_good
