SELECT technician_id, technician_name, market, skill_level, status FROM ct
WHERE technician_id IN (SELECT technician_id FROM dispatch_requests)
