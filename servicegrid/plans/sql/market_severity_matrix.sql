SELECT market,
       CAST(coalesce(sum(open_incidents) FILTER (WHERE severity = 'P1'), 0) AS BIGINT) AS p1,
       CAST(coalesce(sum(open_incidents) FILTER (WHERE severity = 'P2'), 0) AS BIGINT) AS p2,
       CAST(coalesce(sum(open_incidents) FILTER (WHERE severity = 'P3'), 0) AS BIGINT) AS p3,
       CAST(coalesce(sum(open_incidents) FILTER (WHERE severity = 'P4'), 0) AS BIGINT) AS p4
FROM by_market WHERE market IS NOT NULL AND market <> '' GROUP BY market
