-- Every record of every landed file, the header as number 0, read field by field.
WITH lists AS (
    SELECT file_id, regexp_extract_all(
        csv_text || chr(10), '(?s)("([^"]|"")*("|$))?[^,\n]*(,|\n|$)') AS tokens
    FROM landing_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lists
), fields AS (
    SELECT
        file_id, place,
        regexp_replace(token, '(,|\r?\n)$', '') AS field,
        regexp_full_match(token, '(\r?\n)?') AS is_blank,
        sum(suffix(token, chr(10))::INT) OVER (PARTITION BY file_id ORDER BY place)
            - suffix(token, chr(10))::INT AS line
    FROM tokens
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    bool_and(field NOT LIKE '"%' OR regexp_full_match(field, '"([^"]|"")*"')) AS is_good,
    list(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') ORDER BY place)
        AS f
FROM fields
GROUP BY file_id, line
HAVING NOT bool_and(is_blank)
