SELECT table_name, rule_name, CAST(passed AS BIGINT) AS passed, CAST(total - passed AS BIGINT) AS failed FROM (
  SELECT 'customer_account' AS table_name, 'valid_account_id' AS rule_name, count(*) FILTER (WHERE account_id IS NOT NULL) AS passed, count(*) AS total FROM ca
  UNION ALL SELECT 'customer_account', 'valid_tier', count(*) FILTER (WHERE tier IN ('RESIDENTIAL', 'BUSINESS', 'ENTERPRISE')), count(*) FROM ca
  UNION ALL SELECT 'service_incident', 'valid_incident_id', count(*) FILTER (WHERE incident_id IS NOT NULL), count(*) FROM ci
  UNION ALL SELECT 'service_incident', 'valid_severity', count(*) FILTER (WHERE severity IN ('P1', 'P2', 'P3', 'P4')), count(*) FROM ci
  UNION ALL SELECT 'service_incident', 'valid_status', count(*) FILTER (WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED', 'RESOLVED', 'CLOSED')), count(*) FROM ci
  UNION ALL SELECT 'service_order', 'valid_order_id', count(*) FILTER (WHERE order_id IS NOT NULL), count(*) FROM co
  UNION ALL SELECT 'service_order', 'valid_order_status', count(*) FILTER (WHERE status IN ('PENDING', 'PROVISIONING', 'ACTIVE', 'CANCELLED')), count(*) FROM co
  UNION ALL SELECT 'field_technician', 'valid_technician_id', count(*) FILTER (WHERE technician_id IS NOT NULL), count(*) FROM ct
  UNION ALL SELECT 'field_technician', 'valid_tech_status', count(*) FILTER (WHERE status IN ('AVAILABLE', 'DISPATCHED', 'OFF_DUTY')), count(*) FROM ct
)
