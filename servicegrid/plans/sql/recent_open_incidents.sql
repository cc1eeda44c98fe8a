SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id) AS rank,
       incident_id, title, severity, market, status AS incident_status, timezone('UTC', opened_at) AS opened_at
FROM eff WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
QUALIFY rank <= 10
