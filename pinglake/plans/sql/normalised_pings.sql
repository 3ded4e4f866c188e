-- Base rows with their normalised `direction` and `plate`.
SELECT
    *,
    nullif(upper(regexp_replace(sentido, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS direction,
    nullif(upper(regexp_replace(placa, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS plate
FROM ${base_build}
