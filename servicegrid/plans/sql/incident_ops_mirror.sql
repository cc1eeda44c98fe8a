SELECT incident_id, status, assigned_technician_id, ops_notes, timezone('UTC', updated_at) AS updated_at, updated_by
FROM mirror
