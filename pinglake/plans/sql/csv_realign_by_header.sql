WITH records AS ${csv_records}, headers AS (
    SELECT file_id, len(f) AS width, [list_position(f, name) FOR name IN [
        'id_veiculo', 'linha', 'latitude', 'longitude', 'timestamp_gps', 'velocidade', 'sentido',
        'vista', 'placa', 'direcao', 'ignicao', 'hodometro', 'capacidade_pe',
        'capacidade_sentado', 'id_migracao_trajeto', 'timestamp_captura']] AS p
    FROM records
    WHERE record_no = 0 AND is_good
)
SELECT
    file_id, record_no,
    coalesce(width = 16 AND p IS NOT DISTINCT FROM range(1, 17), false) AS header_ok,
    f[p[1]] AS id_veiculo, f[p[2]] AS linha, f[p[3]] AS latitude,
    f[p[4]] AS longitude, f[p[5]] AS timestamp_gps, f[p[6]] AS velocidade,
    f[p[7]] AS sentido, f[p[8]] AS vista, f[p[9]] AS placa,
    f[p[10]] AS direcao, f[p[11]] AS ignicao, f[p[12]] AS hodometro,
    f[p[13]] AS capacidade_pe, f[p[14]] AS capacidade_sentado, f[p[15]] AS id_migracao_trajeto,
    f[p[16]] AS timestamp_captura
FROM records LEFT JOIN headers USING (file_id)
WHERE record_no > 0 AND is_good
