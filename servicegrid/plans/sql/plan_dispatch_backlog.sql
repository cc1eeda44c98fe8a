SELECT i.market, i.position, i.incident_id, i.severity, i.title, i.opened_at, t.technician_id, t.technician_name, t.skill_level
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY market ORDER BY CASE severity WHEN 'P1' THEN 1 WHEN 'P2' THEN 2 WHEN 'P3' THEN 3 ELSE 4 END,
    opened_at NULLS LAST, incident_id) AS position
  FROM eff WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
    AND incident_id NOT IN (SELECT incident_id FROM incident_assignments WHERE assignment_status IN ('PROPOSED', 'CONFIRMED'))
) i
LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY skill_level DESC NULLS LAST, technician_id) AS position
  FROM ct WHERE status = 'AVAILABLE'
) t ON t.market = i.market AND t.position = i.position
