SELECT row_number() OVER (ORDER BY sev_rank, opened_at ASC NULLS LAST, incident_id,
                                  technician_name ASC NULLS FIRST) AS rank,
       incident_id, title, severity, incident_status, ops_notes, market, service_type,
       timezone('UTC', opened_at) AS opened_at, account_name, technician_name
FROM (
  SELECT b.* REPLACE (coalesce(w.status, b.incident_status) AS incident_status,
                      coalesce(w.ops_notes, b.ops_notes) AS ops_notes),
         CASE b.severity WHEN 'P1' THEN 1 WHEN 'P2' THEN 2 WHEN 'P3' THEN 3 ELSE 4 END AS sev_rank
  FROM board b LEFT JOIN ops_writeback w ON w.incident_id = b.incident_id
) WHERE incident_status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
QUALIFY rank <= 100
