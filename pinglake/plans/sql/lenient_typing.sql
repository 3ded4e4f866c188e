WITH text AS (FROM raw_pings), strictly AS (SELECT DISTINCT * FROM ${safe_typing})
SELECT
    l.*,
    (list_count([l.linha, l.ignicao, l.capacidade_pe, l.capacidade_sentado,
                 l.id_migracao_trajeto, year(l.timestamp_gps)])
     - list_count([s.linha, s.ignicao, s.capacidade_pe, s.capacidade_sentado,
                   s.id_migracao_trajeto, year(s.timestamp_gps)]))::INT AS recovered
FROM ${lenient_of_text} AS l JOIN strictly AS s USING (record_id)
