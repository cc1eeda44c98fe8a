SELECT 'customer_account' AS table_name, count(*) AS row_count FROM ca
UNION ALL SELECT 'service_incident', count(*) FROM ci
UNION ALL SELECT 'service_order', count(*) FROM co
UNION ALL SELECT 'field_technician', count(*) FROM ct
UNION ALL SELECT 'service_incident_ops', count(*) FROM mirror
UNION ALL SELECT 'bridge_incident_technician', count(*) FROM incident_assignments
UNION ALL SELECT 'service_incident_ops_writeback', count(*) FROM ops_writeback
UNION ALL SELECT 'dispatch_board', count(*) FROM board
