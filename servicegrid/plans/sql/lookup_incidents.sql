SELECT incident_id, title, severity, status, market, service_type FROM eff
WHERE incident_id IN (SELECT incident_id FROM dispatch_requests)
