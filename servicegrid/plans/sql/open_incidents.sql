SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id) AS rank,
       incident_id, title, severity, status, market, timezone('UTC', updated_at) AS updated_at
FROM ci WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
