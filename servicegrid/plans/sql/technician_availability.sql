SELECT market, count(*) FILTER (WHERE status = 'AVAILABLE') AS available_count,
       count(*) FILTER (WHERE status IN ('DISPATCHED', 'OFF_DUTY')) AS busy_count
FROM ct GROUP BY market
