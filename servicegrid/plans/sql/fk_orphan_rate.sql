SELECT relationship, child_keys, orphans,
       CASE WHEN child_keys = 0 THEN NULL ELSE 100.0 * orphans / child_keys END AS orphan_pct,
       CASE WHEN child_keys = 0 THEN NULL ELSE 100.0 * orphans / child_keys END <= 0.01 AS passed
FROM (
SELECT 'service_incident.customer_account_id -> customer_account.account_id' AS relationship, count(*) AS child_keys,
       count(*) FILTER (WHERE p.k IS NULL) AS orphans
FROM (SELECT customer_account_id AS k FROM ci WHERE customer_account_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT account_id AS k FROM ca) p ON p.k = c.k
UNION ALL
SELECT 'service_order.customer_account_id -> customer_account.account_id' AS relationship, count(*) AS child_keys,
       count(*) FILTER (WHERE p.k IS NULL) AS orphans
FROM (SELECT customer_account_id AS k FROM co WHERE customer_account_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT account_id AS k FROM ca) p ON p.k = c.k
UNION ALL
SELECT 'bridge.incident_id -> service_incident.incident_id' AS relationship, count(*) AS child_keys,
       count(*) FILTER (WHERE p.k IS NULL) AS orphans
FROM (SELECT incident_id AS k FROM incident_assignments WHERE incident_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT incident_id AS k FROM ci) p ON p.k = c.k
UNION ALL
SELECT 'bridge.technician_id -> field_technician.technician_id' AS relationship, count(*) AS child_keys,
       count(*) FILTER (WHERE p.k IS NULL) AS orphans
FROM (SELECT technician_id AS k FROM incident_assignments WHERE technician_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT technician_id AS k FROM ct) p ON p.k = c.k
UNION ALL
SELECT 'ops_replica.incident_id -> service_incident.incident_id' AS relationship, count(*) AS child_keys,
       count(*) FILTER (WHERE p.k IS NULL) AS orphans
FROM (SELECT incident_id AS k FROM ops_replica WHERE incident_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT incident_id AS k FROM ci) p ON p.k = c.k
)
