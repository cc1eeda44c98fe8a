SELECT ci.incident_id, ci.market, ci.severity, timezone('UTC', ci.opened_at) AS opened_at,
       CASE WHEN ci.opened_at IS NOT NULL THEN coalesce(crews.n, 0) END AS available_technicians,
       CASE WHEN ci.opened_at IS NOT NULL THEN coalesce(cases.n, 0) END AS open_incidents
FROM ci
LEFT JOIN (
  SELECT c.incident_id, count(*) AS n
  FROM ci c
  JOIN (
    SELECT upper(market) AS market, upper(status) AS status, updated_at AS began,
           lead(updated_at) OVER (PARTITION BY technician_id ORDER BY updated_at) AS ended
    FROM (SELECT * FROM tech_v QUALIFY row_number() OVER (PARTITION BY technician_id, updated_at ORDER BY _seq DESC) = 1)
  ) t ON t.market = c.market AND t.status = 'AVAILABLE' AND t.began <= c.opened_at AND (t.ended IS NULL OR t.ended > c.opened_at)
  GROUP BY c.incident_id
) crews ON crews.incident_id = ci.incident_id
LEFT JOIN (
  SELECT c.incident_id, count(*) AS n
  FROM ci c
  JOIN (
    SELECT incident_id, upper(market) AS market, upper(status) AS status, updated_at AS began,
           lead(updated_at) OVER (PARTITION BY incident_id ORDER BY updated_at) AS ended
    FROM (SELECT * FROM inc_v QUALIFY row_number() OVER (PARTITION BY incident_id, updated_at ORDER BY _seq DESC) = 1)
  ) i ON i.market = c.market AND i.status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') AND i.incident_id <> c.incident_id
     AND i.began <= c.opened_at AND (i.ended IS NULL OR i.ended > c.opened_at)
  GROUP BY c.incident_id
) cases ON cases.incident_id = ci.incident_id
