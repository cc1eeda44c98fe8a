SELECT incident_id, status, ops_notes, timezone('UTC', updated_at) AS updated_at, updated_by FROM ops_writeback
WHERE incident_id NOT IN (SELECT incident_id FROM status_edits)
UNION ALL
SELECT incident_id, upper(status), ops_notes, timezone('UTC', requested_at) AS updated_at, coalesce(user_id, 'ops_console')
FROM status_edits QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY request_id DESC) = 1
