SELECT * FROM (
  WITH valid AS (
    SELECT DISTINCT d.* FROM dispatch_requests d JOIN ci i USING (incident_id) JOIN ct t USING (technician_id)
    WHERE i.market IS NOT DISTINCT FROM t.market
  ),
  edited AS (
    SELECT incident_id, arg_max(status, request_id) AS status, bool_or(coalesce(ops_notes, '') <> '') AS noted
    FROM status_edits GROUP BY incident_id
  ),
  mirror_after AS (
    SELECT incident_id, CASE WHEN e.incident_id IS NULL THEN m.status ELSE e.status END AS status
    FROM ops_mirror m FULL JOIN edited e USING (incident_id) WHERE m.incident_id IS NOT NULL OR e.noted
  ),
  states AS (
    SELECT i.market, i.status AS own, m.status AS m0, n.status AS m1, w.status AS w0,
           CASE WHEN v.incident_id IS NULL THEN w.status ELSE 'DISPATCHED' END AS w1,
           a.incident_id IS NOT NULL AS a0, a.incident_id IS NOT NULL OR v.incident_id IS NOT NULL AS a1
    FROM ci i LEFT JOIN ops_mirror m USING (incident_id) LEFT JOIN mirror_after n USING (incident_id)
    LEFT JOIN ops_writeback w USING (incident_id) LEFT JOIN (SELECT DISTINCT incident_id FROM valid) v USING (incident_id)
    LEFT JOIN (SELECT DISTINCT incident_id FROM incident_assignments WHERE assignment_status IN ('PROPOSED', 'CONFIRMED')) a USING (incident_id)
  )
  SELECT market,
         count(*) FILTER (coalesce(m0, own) IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS kpi_open_before,
         count(*) FILTER (coalesce(m1, own) IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS kpi_open_after,
         count(*) FILTER (coalesce(w0, m0, own) IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS live_open_before,
         count(*) FILTER (coalesce(w1, m1, own) IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS live_open_after,
         count(*) FILTER (a0) AS assigned_before, count(*) FILTER (a1) AS assigned_after
  FROM states GROUP BY market
)
