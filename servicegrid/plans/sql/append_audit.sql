SELECT audit_id, request_id, agent_name, tool_name, user_id, query_text, result_summary,
       timezone('UTC', created_at) AS created_at
FROM audit
