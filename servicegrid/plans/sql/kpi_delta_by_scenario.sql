SELECT * FROM (
  WITH batches AS (
    SELECT batch_no, scenario, row_number() OVER (ORDER BY batch_no, scenario) AS batch
    FROM (SELECT DISTINCT batch_no, scenario FROM scenario_changes)
  ),
  versions AS (
    SELECT 'incident' AS entity, incident_id AS id, updated_at, 0 AS batch, _seq, upper(status) AS status, upper(severity) AS severity FROM inc_v
    UNION ALL SELECT 'order', order_id, updated_at, 0, _seq, upper(status), NULL FROM ord_v
    UNION ALL SELECT 'technician', technician_id, updated_at, 0, _seq, upper(status), NULL FROM tech_v
    UNION ALL
    SELECT entity, entity_id, coalesce(updated_at, TIMESTAMPTZ '2026-06-05 12:00:00+00'), batch, change_id, upper(status), upper(severity)
    FROM scenario_changes JOIN batches USING (batch_no, scenario) WHERE entity IN ('incident', 'order', 'technician')
  ),
  states AS (
    SELECT s.step, v.* FROM (SELECT 0 AS step UNION ALL SELECT batch FROM batches) s JOIN versions v ON v.batch <= s.step
    QUALIFY row_number() OVER (PARTITION BY step, entity, id ORDER BY updated_at DESC, batch DESC, _seq DESC) = 1
  ),
  figures AS (
    SELECT step,
           count(*) FILTER (entity = 'incident' AND status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS total_open_incidents,
           count(*) FILTER (entity = 'incident' AND status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') AND severity = 'P1') AS open_p1_incidents,
           count(*) FILTER (entity = 'order' AND status = 'PROVISIONING') AS orders_in_provisioning,
           count(*) FILTER (entity = 'technician' AND status = 'AVAILABLE') AS available_technicians
    FROM states GROUP BY step
  ),
  long AS (UNPIVOT figures ON COLUMNS(* EXCLUDE step) INTO NAME metric VALUE figure)
  SELECT batch_no, scenario, a.metric, b.figure AS before, a.figure AS after, a.figure - b.figure AS delta
  FROM long a JOIN long b ON b.step = a.step - 1 AND b.metric = a.metric JOIN batches ON batch = a.step
)
