WITH headers AS (
    SELECT
        strptime(file_path[9:18], '%Y/%m/%d')::DATE AS folder_date,
        [coalesce(name, '') FOR name IN f IF is_good] AS names,
        ['id_veiculo', 'linha', 'latitude', 'longitude', 'timestamp_gps', 'velocidade', 'sentido',
         'vista', 'placa', 'direcao', 'ignicao', 'hodometro', 'capacidade_pe',
         'capacidade_sentado', 'id_migracao_trajeto', 'timestamp_captura'] AS expected
    FROM ${csv_records} JOIN landing_files USING (file_id)
    WHERE record_no = 0
), layouts AS (
    SELECT
        folder_date,
        [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN expected IF list_position(names, name) <> list_position(expected, name)]
            AS moved,
        list_sort(list_distinct([name FOR name IN names IF NOT list_contains(expected, name)]))
            AS added
    FROM headers
)
SELECT
    array_to_string(missing, ',') AS missing_columns,
    array_to_string(moved, ',') AS moved_columns,
    array_to_string(added, ',') AS unknown_columns,
    count(*) AS files, min(folder_date) AS first_folder, max(folder_date) AS last_folder
FROM layouts
GROUP BY 1, 2, 3
