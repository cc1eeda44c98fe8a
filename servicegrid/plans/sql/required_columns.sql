SELECT 'customer_account' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_count, count(*) AS row_count FROM ca
UNION ALL SELECT 'customer_account' AS table_name, 'account_name' AS column_name, count(*) FILTER (WHERE account_name IS NULL) AS null_count, count(*) AS row_count FROM ca
UNION ALL SELECT 'customer_account' AS table_name, 'market' AS column_name, count(*) FILTER (WHERE market IS NULL) AS null_count, count(*) AS row_count FROM ca
UNION ALL SELECT 'customer_account' AS table_name, 'tier' AS column_name, count(*) FILTER (WHERE tier IS NULL) AS null_count, count(*) AS row_count FROM ca
UNION ALL SELECT 'customer_account' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(*) AS row_count FROM ca
UNION ALL SELECT 'service_incident' AS table_name, 'incident_id' AS column_name, count(*) FILTER (WHERE incident_id IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'customer_account_id' AS column_name, count(*) FILTER (WHERE customer_account_id IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'market' AS column_name, count(*) FILTER (WHERE market IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'severity' AS column_name, count(*) FILTER (WHERE severity IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'opened_at' AS column_name, count(*) FILTER (WHERE opened_at IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_incident' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(*) AS row_count FROM ci
UNION ALL SELECT 'service_order' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(*) AS row_count FROM co
UNION ALL SELECT 'service_order' AS table_name, 'customer_account_id' AS column_name, count(*) FILTER (WHERE customer_account_id IS NULL) AS null_count, count(*) AS row_count FROM co
UNION ALL SELECT 'service_order' AS table_name, 'service_type' AS column_name, count(*) FILTER (WHERE service_type IS NULL) AS null_count, count(*) AS row_count FROM co
UNION ALL SELECT 'service_order' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS row_count FROM co
UNION ALL SELECT 'service_order' AS table_name, 'market' AS column_name, count(*) FILTER (WHERE market IS NULL) AS null_count, count(*) AS row_count FROM co
UNION ALL SELECT 'service_order' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(*) AS row_count FROM co
UNION ALL SELECT 'field_technician' AS table_name, 'technician_id' AS column_name, count(*) FILTER (WHERE technician_id IS NULL) AS null_count, count(*) AS row_count FROM ct
UNION ALL SELECT 'field_technician' AS table_name, 'technician_name' AS column_name, count(*) FILTER (WHERE technician_name IS NULL) AS null_count, count(*) AS row_count FROM ct
UNION ALL SELECT 'field_technician' AS table_name, 'market' AS column_name, count(*) FILTER (WHERE market IS NULL) AS null_count, count(*) AS row_count FROM ct
UNION ALL SELECT 'field_technician' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS row_count FROM ct
UNION ALL SELECT 'field_technician' AS table_name, 'skill_level' AS column_name, count(*) FILTER (WHERE skill_level IS NULL) AS null_count, count(*) AS row_count FROM ct
UNION ALL SELECT 'field_technician' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(*) AS row_count FROM ct
