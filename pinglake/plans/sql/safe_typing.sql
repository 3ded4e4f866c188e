WITH raw AS (FROM raw_pings)
SELECT * FROM ${typed_of_raw}
