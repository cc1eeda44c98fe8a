SELECT ci.incident_id, s.status,
       CASE WHEN r.incident_id IS NOT NULL AND r.ops_notes IS NOT NULL THEN r.ops_notes
            ELSE ci.ops_notes END AS ops_notes,
       coalesce(nullif(ci.market, ''), 'UNKNOWN') AS market_label,
       coalesce(nullif(ci.severity, ''), 'UNKNOWN') AS severity_label,
       timezone('UTC', ci.opened_at) AS opened_at,
       s.status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') AS is_open
FROM ci
LEFT JOIN ops_replica r ON r.incident_id = ci.incident_id
CROSS JOIN LATERAL (SELECT upper(coalesce(nullif(r.status, ''), nullif(ci.status, ''), 'OPEN')) AS status) s
