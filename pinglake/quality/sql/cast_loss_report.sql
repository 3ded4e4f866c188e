WITH names AS (
    SELECT unnest([
        'linha', 'latitude', 'longitude', 'timestamp_gps', 'velocidade', 'direcao', 'ignicao',
        'hodometro', 'capacidade_pe', 'capacidade_sentado', 'id_migracao_trajeto',
        'timestamp_captura']) AS column_name
), texts AS (
    FROM raw_pings UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
), flags AS (
    SELECT DISTINCT
        record_id, COLUMNS(* EXCLUDE (record_id)) IS NOT NULL AS '\0',
        etl_update_date IS NOT NULL AS timestamp_captura
    FROM ${safe_typing}
), verdicts AS (
    FROM flags UNPIVOT (is_typed FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
), counts AS (
    SELECT column_name, nullif(text, '') AS text, is_typed, count(*) AS n
    FROM texts JOIN verdicts USING (record_id, column_name)
    GROUP BY ALL
), losses AS (
    SELECT *, text IS NOT NULL AND NOT is_typed AS is_lost FROM counts
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (is_typed), 0)::BIGINT AS typed,
    coalesce(sum(n) FILTER (is_lost), 0)::BIGINT AS lost,
    count(*) FILTER (is_lost) AS distinct_lost,
    first(text ORDER BY n DESC, text) FILTER (is_lost) AS top_lost_value,
    coalesce(max(n) FILTER (is_lost), 0) AS top_lost_count
FROM names LEFT JOIN losses USING (column_name)
GROUP BY column_name
