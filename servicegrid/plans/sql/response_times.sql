SELECT c.market, c.severity, s.stage, count(*) AS incidents, count(hours) AS reached, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM ci c
CROSS JOIN (VALUES ('dispatch'), ('resolution')) s(stage)
LEFT JOIN LATERAL (
  SELECT (epoch_us(min(v.updated_at)) - epoch_us(c.opened_at)) / 3600000000.0 AS hours
  FROM inc_v v
  WHERE v.incident_id = c.incident_id
    AND CASE s.stage WHEN 'dispatch' THEN upper(v.status) = 'DISPATCHED' ELSE upper(v.status) IN ('RESOLVED', 'CLOSED') END
) ON true
WHERE c.opened_at IS NOT NULL
GROUP BY c.market, c.severity, s.stage
