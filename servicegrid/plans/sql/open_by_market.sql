SELECT market, count(*) AS open_count, count(*) FILTER (WHERE severity = 'P1') AS p1_count
FROM eff WHERE status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED') GROUP BY market
