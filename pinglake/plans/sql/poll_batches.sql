-- Follows each collector's held polls from one poll to the next.
WITH RECURSIVE polls AS (
    SELECT *, row_number() OVER (PARTITION BY collector_id ORDER BY timestamp_captura, poll_id) AS n
    FROM ${poll_status}
    WHERE status = 'usable'
), steps AS (
    SELECT collector_id, n, [{'id': poll_id, 'time': timestamp_captura}] AS held
    FROM polls
    WHERE n = 1
    UNION ALL
    SELECT p.collector_id, p.n, list_append(
        [h FOR h IN s.held
            IF len(s.held) < 10 AND h.time >= p.timestamp_captura - INTERVAL 600 SECOND],
        {'id': p.poll_id, 'time': p.timestamp_captura})
    FROM steps AS s JOIN polls AS p ON p.collector_id = s.collector_id AND p.n = s.n + 1
), kept AS (
    SELECT * FROM steps QUALIFY len(held) = 10 OR n = max(n) OVER (PARTITION BY collector_id)
), members AS (
    SELECT
        unnest(held).id AS poll_id,
        if(len(held) = 10, 'batched', 'pending') AS outcome,
        if(len(held) = 10, held[1], NULL) AS opener
    FROM kept
)
SELECT
    poll_id, collector_id, timestamp_captura, coalesce(outcome, 'expired') AS outcome,
    opener.id AS batch_id, opener.time AS batch_start
FROM polls LEFT JOIN members USING (poll_id)
