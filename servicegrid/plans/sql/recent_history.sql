SELECT row_number() OVER (ORDER BY created_at DESC, run_id) AS rank,
       run_id, operation, path, latency_ms, detail, timezone('UTC', created_at) AS created_at
FROM run_history QUALIFY rank <= 25
