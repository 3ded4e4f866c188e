-- The base rows of all staged pings, with the record id as `tie`.
WITH staged AS (SELECT *, 1 AS run, record_id AS tie FROM ${finite_pings})
SELECT * FROM ${base_of_staged}
