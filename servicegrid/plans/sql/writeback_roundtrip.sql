SELECT r.incident_id,
       coalesce(w.incident_id IS NOT NULL AND r.status IS NOT DISTINCT FROM w.status
                AND r.ops_notes IS NOT DISTINCT FROM w.ops_notes, false) AS reached,
       CAST(CASE WHEN w.incident_id IS NOT NULL
                 THEN trunc((epoch_us(w.updated_at) - epoch_us(r.updated_at)) / 1000000.0) END AS BIGINT) AS lag_seconds
FROM ops_replica r LEFT JOIN ops_writeback w ON w.incident_id = r.incident_id
WHERE r.updated_by IS NULL OR r.updated_by <> 'dlt_pipeline'
