SELECT market, service_type, avg_hours_to_resolve, incident_count FROM mttr
