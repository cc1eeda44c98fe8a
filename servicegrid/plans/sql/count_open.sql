SELECT count(*) AS open_incidents FROM ci
WHERE market = 'LAKESIDE' AND severity = 'P1' AND status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')
