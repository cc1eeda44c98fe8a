SELECT * FROM (
  WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-06-06', INTERVAL 1 DAY) r(d)),
  versions AS (
    SELECT 'i' || incident_id AS id, updated_at, _seq, landed_at, upper(status) AS status, upper(severity) AS severity FROM inc_v
    UNION ALL SELECT 'o' || order_id, updated_at, _seq, landed_at, upper(status), NULL FROM ord_v
    UNION ALL SELECT 't' || technician_id, updated_at, _seq, landed_at, upper(status), NULL FROM tech_v
  ),
  shown AS (
    SELECT day, id, status, severity FROM days JOIN versions ON landed_at < CAST(day + 1 AS TIMESTAMPTZ)
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY updated_at DESC, _seq DESC) = 1
  )
  SELECT day,
         count(*) FILTER (id[1] = 'i' AND status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS total_open_incidents,
         count(*) FILTER (id[1] = 'i' AND status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') AND severity = 'P1') AS open_p1_incidents,
         count(*) FILTER (id[1] = 'o' AND status = 'PROVISIONING') AS orders_in_provisioning,
         count(*) FILTER (id[1] = 't' AND status = 'AVAILABLE') AS available_technicians
  FROM days LEFT JOIN shown USING (day) GROUP BY day
)
