SELECT severity, CAST(sum(open_incidents) AS BIGINT) AS total FROM by_market GROUP BY severity
