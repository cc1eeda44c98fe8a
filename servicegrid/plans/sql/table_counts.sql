SELECT 'service_incident' AS table_name, count(*) AS row_count FROM ci
UNION ALL SELECT 'ops_replica', count(*) FROM ops_replica
