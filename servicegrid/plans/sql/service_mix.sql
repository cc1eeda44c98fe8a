SELECT coalesce(service_type, 'Unknown') AS service_type, count(*) AS incident_count
FROM ci WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') GROUP BY 1
