-- Shared definitions: current entity tables, mirror, live incidents, board and
-- KPI views over the input tables, with the reporting instant 2026-06-05 12:00 UTC.
WITH
inc_v AS (
  SELECT * REPLACE (coalesce(updated_at, TIMESTAMPTZ '2026-06-05 12:00:00+00') AS updated_at)
  FROM incident_log
),
ci AS (
  SELECT incident_id, customer_account_id, upper(market) AS market, upper(severity) AS severity,
         upper(status) AS status, trim(title, ' ') AS title, description,
         upper(service_type) AS service_type,
         CAST(rtrim(replace(opened_at, 'T', ' '), 'Z') || '+00' AS TIMESTAMPTZ) AS opened_at,
         CAST(rtrim(replace(resolved_at, 'T', ' '), 'Z') || '+00' AS TIMESTAMPTZ) AS resolved_at,
         assigned_technician_id, ops_notes, updated_at
  FROM inc_v
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, _seq DESC) = 1
),
acc_v AS (
  SELECT * REPLACE (coalesce(updated_at, TIMESTAMPTZ '2026-06-05 12:00:00+00') AS updated_at)
  FROM account_log
),
ca AS (
  SELECT account_id, trim(account_name, ' ') AS account_name, upper(market) AS market,
         upper(tier) AS tier, updated_at
  FROM acc_v
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, _seq DESC) = 1
),
ord_v AS (
  SELECT * REPLACE (coalesce(updated_at, TIMESTAMPTZ '2026-06-05 12:00:00+00') AS updated_at)
  FROM order_log
),
co AS (
  SELECT order_id, customer_account_id, upper(service_type) AS service_type,
         upper(status) AS status, upper(market) AS market,
         CAST(promised_date AS DATE) AS promised_date, updated_at
  FROM ord_v
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, _seq DESC) = 1
),
tech_v AS (
  SELECT * REPLACE (coalesce(updated_at, TIMESTAMPTZ '2026-06-05 12:00:00+00') AS updated_at)
  FROM technician_log
),
ct AS (
  SELECT technician_id, trim(technician_name, ' ') AS technician_name, upper(market) AS market,
         upper(status) AS status, upper(skill_level) AS skill_level, updated_at
  FROM tech_v
  QUALIFY row_number() OVER (PARTITION BY technician_id ORDER BY updated_at DESC, _seq DESC) = 1
),
mirror AS (
  SELECT incident_id, status, assigned_technician_id, ops_notes, updated_at,
         'dlt_pipeline' AS updated_by
  FROM ci
),
eff AS (
  SELECT ci.incident_id, ci.customer_account_id, ci.market, ci.severity, ci.status AS base_status,
         coalesce(w.status, m.status, ci.status) AS status, ci.title, ci.description,
         ci.service_type, ci.opened_at, ci.resolved_at, ci.assigned_technician_id,
         coalesce(w.ops_notes, m.ops_notes, ci.ops_notes) AS ops_notes, ci.updated_at
  FROM ci
  LEFT JOIN ops_writeback w ON w.incident_id = ci.incident_id
  LEFT JOIN mirror m ON m.incident_id = ci.incident_id
),
board AS (
  SELECT i.incident_id, i.title, i.severity, coalesce(m.status, i.status) AS incident_status,
         i.market, i.service_type, i.opened_at, coalesce(m.ops_notes, i.ops_notes) AS ops_notes,
         a.account_name, a.tier AS account_tier, t.technician_id, t.technician_name,
         t.status AS technician_status, b.assignment_status, b.assigned_at
  FROM ci i
  JOIN ca a ON i.customer_account_id = a.account_id
  LEFT JOIN mirror m ON m.incident_id = i.incident_id
  LEFT JOIN (SELECT * FROM incident_assignments
             WHERE assignment_status IN ('PROPOSED', 'CONFIRMED')) b ON b.incident_id = i.incident_id
  LEFT JOIN ct t ON t.technician_id = b.technician_id
),
by_market AS (
  SELECT market, severity, count(*) AS open_incidents, min(opened_at) AS oldest_opened_at
  FROM ci WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
  GROUP BY market, severity
),
mttr AS (
  SELECT market, service_type,
         avg(date_sub('hour', timezone('UTC', opened_at),
                      timezone('UTC', coalesce(resolved_at, TIMESTAMPTZ '2026-06-05 12:00:00+00')))) AS avg_hours_to_resolve,
         count(*) AS incident_count
  FROM ci WHERE opened_at >= TIMESTAMPTZ '2026-05-06 00:00:00+00'
  GROUP BY market, service_type
),
sla AS (
  SELECT market, service_type, status, count(*) AS order_count,
         count(*) FILTER (WHERE promised_date >= DATE '2026-06-05') AS on_track_count
  FROM co GROUP BY market, service_type, status
),
util AS (
  SELECT t.market, t.status, t.skill_level, count(*) AS technician_count,
         count(DISTINCT b.incident_id) AS active_assignments,
         count(DISTINCT t.technician_id) AS distinct_technicians
  FROM ct t
  LEFT JOIN incident_assignments b
    ON b.technician_id = t.technician_id AND b.assignment_status IN ('PROPOSED', 'CONFIRMED')
  GROUP BY t.market, t.status, t.skill_level
),
audit AS (
  SELECT DISTINCT sha256(CAST(request_id AS VARCHAR) || '|' || tool_name) AS audit_id, request_id,
         agent_name, tool_name, user_id, query_text,
         CASE WHEN tool_name = 'propose_dispatch' THEN substring(result_summary, 1, 500)
              ELSE result_summary END AS result_summary,
         called_at AS created_at
  FROM tool_calls
)
