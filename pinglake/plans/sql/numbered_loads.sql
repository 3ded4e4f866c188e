-- Staged pings with the number of the load that brings them.
SELECT *, (1 + (loaded_at >= '2024-02-28 12:00')::INT + (loaded_at >= '2024-03-01 20:00')::INT)
    AS load_no
FROM ${finite_pings}
