SELECT coalesce(nullif(ci.market, ''), 'UNKNOWN') AS market_label, count(*) AS open_count,
       count(*) FILTER (WHERE ci.severity = 'P1') AS p1_count
FROM ci LEFT JOIN ops_replica r ON r.incident_id = ci.incident_id
WHERE upper(coalesce(nullif(r.status, ''), nullif(ci.status, ''), 'OPEN'))
      IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
GROUP BY 1
