SELECT request_id, incident_id, technician_id,
       CASE WHEN error IS NULL THEN 'approved' ELSE 'rejected' END AS outcome, error,
       CASE WHEN error IS NULL THEN 'CONFIRMED' END AS assignment_status,
       CASE WHEN error IS NULL THEN 'DISPATCHED' END AS incident_status
FROM (SELECT r.request_id, r.incident_id, r.technician_id,
       CASE WHEN i.incident_id IS NULL THEN 'incident_not_found'
            WHEN t.technician_id IS NULL THEN 'technician_not_found'
            WHEN i.market IS DISTINCT FROM t.market THEN 'market_mismatch' END AS error,
       t.status AS t_status, t.technician_name, i.severity, i.title, r.user_id, r.ops_notes, r.requested_at
FROM (SELECT DISTINCT * FROM dispatch_requests) r
LEFT JOIN eff i ON i.incident_id = r.incident_id
LEFT JOIN ct t ON t.technician_id = r.technician_id)
