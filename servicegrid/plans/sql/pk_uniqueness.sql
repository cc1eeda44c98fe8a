SELECT * FROM (
  SELECT 'bridge_incident_technician' AS table_name,
         coalesce(incident_id, '') || '|' || coalesce(technician_id, '') AS key_value, count(*) AS occurrences
  FROM incident_assignments GROUP BY incident_id, technician_id
  UNION ALL SELECT 'service_incident_ops_writeback', coalesce(incident_id, ''), count(*) FROM ops_writeback GROUP BY incident_id
  UNION ALL SELECT 'ops_replica', coalesce(incident_id, ''), count(*) FROM ops_replica GROUP BY incident_id
  UNION ALL SELECT 'customer_account', coalesce(account_id, ''), count(*) FROM ca GROUP BY account_id
  UNION ALL SELECT 'service_incident', coalesce(incident_id, ''), count(*) FROM ci GROUP BY incident_id
  UNION ALL SELECT 'service_order', coalesce(order_id, ''), count(*) FROM co GROUP BY order_id
  UNION ALL SELECT 'field_technician', coalesce(technician_id, ''), count(*) FROM ct GROUP BY technician_id
) WHERE occurrences > 1
