SELECT row_number() OVER (ORDER BY created_at DESC, request_id DESC, tool_name) AS rank,
       request_id, tool_name, user_id, query_text, result_summary, timezone('UTC', created_at) AS created_at
FROM audit WHERE agent_name = 'incident_triage'
QUALIFY rank <= 15
