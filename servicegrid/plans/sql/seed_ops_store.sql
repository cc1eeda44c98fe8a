SELECT incident_id, status, assigned_technician_id, ops_notes, timezone('UTC', updated_at) AS updated_at, updated_by FROM ops_replica
UNION ALL
SELECT incident_id, status, assigned_technician_id, ops_notes, timezone('UTC', updated_at) AS updated_at, updated_by FROM mirror
WHERE incident_id NOT IN (SELECT incident_id FROM ops_replica)
