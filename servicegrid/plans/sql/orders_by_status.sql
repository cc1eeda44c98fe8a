SELECT status, CAST(sum(order_count) AS BIGINT) AS order_count FROM sla GROUP BY status
