WITH loads AS (SELECT DISTINCT record_id, load_no FROM ${numbered_loads})
SELECT * EXCLUDE (run, tie) FROM ${kept_records} JOIN loads ON record_id = tie
