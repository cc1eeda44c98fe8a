SELECT row_number() OVER (ORDER BY updated_at DESC, incident_id) AS rank,
       incident_id, status, ops_notes, timezone('UTC', updated_at) AS updated_at, updated_by
FROM ops_replica QUALIFY rank <= 12
