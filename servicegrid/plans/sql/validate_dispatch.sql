SELECT request_id, incident_id, technician_id, error IS NULL AS valid, error,
       error IS NULL AND coalesce(t_status = 'AVAILABLE', false) = false AS warning,
       CASE WHEN error IS NULL THEN
         'Propose dispatch: assign ' || coalesce(technician_name, '') || ' (' || coalesce(technician_id, '')
         || ') to ' || coalesce(incident_id, '') || ' (' || coalesce(severity, '') || ' · '
         || coalesce(substring(title, 1, 60), '')
         || '). Updates bridge_incident_technician + status DISPATCHED on approval.' END AS reasoning
FROM (SELECT r.request_id, r.incident_id, r.technician_id,
       CASE WHEN i.incident_id IS NULL THEN 'incident_not_found'
            WHEN t.technician_id IS NULL THEN 'technician_not_found'
            WHEN i.market IS DISTINCT FROM t.market THEN 'market_mismatch' END AS error,
       t.status AS t_status, t.technician_name, i.severity, i.title, r.user_id, r.ops_notes, r.requested_at
FROM (SELECT DISTINCT * FROM dispatch_requests) r
LEFT JOIN eff i ON i.incident_id = r.incident_id
LEFT JOIN ct t ON t.technician_id = r.technician_id)
