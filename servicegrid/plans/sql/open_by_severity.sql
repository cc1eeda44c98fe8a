SELECT severity,
       CAST(CASE severity WHEN 'P1' THEN 1 WHEN 'P2' THEN 2 WHEN 'P3' THEN 3 ELSE 4 END AS INTEGER) AS severity_rank,
       count(*) AS incident_count
FROM eff WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') GROUP BY severity
