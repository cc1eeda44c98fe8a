SELECT market, status, skill_level, technician_count, active_assignments, distinct_technicians
FROM util
