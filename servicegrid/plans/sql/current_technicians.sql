SELECT technician_id, technician_name, market, status, skill_level, timezone('UTC', updated_at) AS updated_at
FROM ct
