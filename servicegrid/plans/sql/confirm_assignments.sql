SELECT incident_id, technician_id, assignment_status, timezone('UTC', assigned_at) AS assigned_at, assigned_by
FROM incident_assignments a
WHERE NOT EXISTS (SELECT 1 FROM dispatch_requests r
                  WHERE a.incident_id = r.incident_id AND a.technician_id = r.technician_id)
UNION ALL
SELECT incident_id, technician_id, 'CONFIRMED', timezone('UTC', requested_at) AS assigned_at, coalesce(user_id, 'ops_console')
FROM dispatch_requests
QUALIFY row_number() OVER (PARTITION BY incident_id, technician_id ORDER BY request_id DESC) = 1
