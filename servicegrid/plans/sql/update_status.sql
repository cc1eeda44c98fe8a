SELECT coalesce(m.incident_id, l.incident_id) AS incident_id,
       CASE WHEN l.incident_id IS NOT NULL THEN l.status ELSE m.status END AS status,
       m.assigned_technician_id,
       coalesce(n.ops_notes, m.ops_notes) AS ops_notes,
       timezone('UTC', CASE WHEN l.incident_id IS NOT NULL THEN l.requested_at ELSE m.updated_at END) AS updated_at,
       CASE WHEN l.incident_id IS NOT NULL THEN 'incident_triage' ELSE m.updated_by END AS updated_by
FROM mirror m
FULL OUTER JOIN (SELECT * FROM status_edits
                 QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY request_id DESC) = 1) l
  ON l.incident_id = m.incident_id
LEFT JOIN (SELECT * FROM status_edits WHERE nullif(ops_notes, '') IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY request_id DESC) = 1) n
  ON n.incident_id = coalesce(m.incident_id, l.incident_id)
WHERE m.incident_id IS NOT NULL OR n.incident_id IS NOT NULL
