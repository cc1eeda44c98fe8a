SELECT row_number() OVER (ORDER BY CASE severity WHEN 'P1' THEN 1 WHEN 'P2' THEN 2
                                  WHEN 'P3' THEN 3 ELSE 4 END,
                                  incident_id, technician_id ASC NULLS FIRST,
                                  assigned_at ASC NULLS FIRST, assignment_status ASC NULLS FIRST) AS rank,
       incident_id, title, severity, incident_status, market, service_type, timezone('UTC', opened_at) AS opened_at,
       ops_notes, account_name, account_tier, technician_id, technician_name, technician_status,
       assignment_status, timezone('UTC', assigned_at) AS assigned_at
FROM board WHERE incident_status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
