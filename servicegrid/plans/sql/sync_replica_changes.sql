SELECT coalesce(m.incident_id, r.incident_id) AS incident_id,
       CASE WHEN r.incident_id IS NULL THEN 'insert' WHEN m.incident_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       m.status, m.assigned_technician_id, m.ops_notes, timezone('UTC', m.updated_at) AS updated_at, m.updated_by
FROM mirror m FULL OUTER JOIN ops_replica r ON r.incident_id = m.incident_id
WHERE m.incident_id IS NULL OR r.incident_id IS NULL
   OR m.status IS DISTINCT FROM r.status
   OR m.assigned_technician_id IS DISTINCT FROM r.assigned_technician_id
   OR m.ops_notes IS DISTINCT FROM r.ops_notes
   OR m.updated_at IS DISTINCT FROM r.updated_at
   OR m.updated_by IS DISTINCT FROM r.updated_by
