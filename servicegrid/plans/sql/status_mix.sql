SELECT status, count(*) AS cnt FROM ci
WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED', 'RESOLVED') GROUP BY status
