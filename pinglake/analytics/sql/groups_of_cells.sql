-- Each row (t, y, x) of a relation `cells` with the lowest cell that it is connected to.
WITH RECURSIVE reach AS (
    SELECT t, y, x, [t, y, x] AS origin FROM cells
    UNION
    SELECT c.t, c.y, c.x, origin
    FROM reach AS r
    JOIN cells AS c ON c.y BETWEEN r.y - 1 AND r.y + 1 AND c.x BETWEEN r.x - 1 AND r.x + 1
        AND c.t BETWEEN r.t - 1 AND r.t + 1
)
SELECT t, y, x, min(origin) AS lowest FROM reach GROUP BY ALL
