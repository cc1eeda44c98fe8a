, versions AS (
  SELECT DISTINCT incident_id, _seq, updated_at, upper(status) AS status FROM inc_v
), changes AS (
  SELECT * FROM versions
  WINDOW v AS (PARTITION BY incident_id ORDER BY updated_at, _seq)
  QUALIFY row_number() OVER v = 1 OR status IS DISTINCT FROM lag(status) OVER v
), events AS (
  SELECT incident_id, updated_at AS happened_at, 'status' AS source, NULL AS actor, status AS action, NULL AS detail FROM changes
  UNION ALL
  SELECT incident_id, assigned_at, 'assignment', assigned_by, assignment_status, technician_id FROM incident_assignments
  UNION ALL
  SELECT incident_id, updated_at, 'writeback', updated_by, status, ops_notes FROM ops_writeback
  UNION ALL
  SELECT incident_id, updated_at, 'mirror', updated_by, status, ops_notes FROM ops_mirror
  UNION ALL
  SELECT split_part(substring(query_text, strpos(query_text, '=') + 1), ',', 1), created_at, 'audit', user_id, tool_name, query_text
  FROM audit_log WHERE starts_with(query_text, 'incident_id=') OR starts_with(query_text, 'PROPOSED incident_id=')
), numbered AS (
  SELECT *, row_number() OVER () AS n FROM events
), found AS (
  SELECT n, arg_max({'s': c.status}, (c.updated_at, c._seq)) AS own
  FROM numbered e JOIN changes c ON c.incident_id = e.incident_id AND c.updated_at <= e.happened_at
  GROUP BY n
)
SELECT incident_id, timezone('UTC', happened_at) AS happened_at, source, actor, action, detail, own.s AS own_status
FROM numbered LEFT JOIN found USING (n)
