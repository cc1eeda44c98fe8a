SELECT market,
       CAST(coalesce(sum(technician_count) FILTER (WHERE status = 'AVAILABLE'), 0) AS BIGINT) AS available,
       CAST(coalesce(sum(technician_count) FILTER (WHERE status IS NULL OR status <> 'AVAILABLE'), 0) AS BIGINT) AS busy
FROM util WHERE market IS NOT NULL AND market <> '' GROUP BY market
