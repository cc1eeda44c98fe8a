SELECT incident_id, technician_id, assignment_status, timezone('UTC', assigned_at) AS assigned_at, assigned_by
FROM incident_assignments
UNION ALL
SELECT incident_id, technician_id, 'PROPOSED', timezone('UTC', requested_at) AS assigned_at, coalesce(user_id, 'incident_triage')
FROM (SELECT DISTINCT * FROM dispatch_requests) r
WHERE NOT EXISTS (SELECT 1 FROM incident_assignments a
                  WHERE a.incident_id = r.incident_id AND a.technician_id = r.technician_id)
QUALIFY row_number() OVER (PARTITION BY incident_id, technician_id ORDER BY request_id) = 1
