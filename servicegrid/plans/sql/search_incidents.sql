SELECT row_number() OVER (ORDER BY CASE severity WHEN 'P1' THEN 1 WHEN 'P2' THEN 2
                                  WHEN 'P3' THEN 3 ELSE 4 END, opened_at ASC NULLS LAST, incident_id) AS rank,
       incident_id, title, severity, status, market, service_type, timezone('UTC', opened_at) AS opened_at
FROM eff
WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') AND market = 'LAKESIDE'
  AND (contains(lower(title), '40%') OR coalesce(contains(lower(description), '40%'), false))
QUALIFY rank <= 25
