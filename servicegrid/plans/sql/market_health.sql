SELECT m.market,
  (SELECT count(*) FROM ci WHERE ci.market = upper(m.market) AND status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED')) AS open_incidents,
  (SELECT count(*) FROM ci WHERE ci.market = upper(m.market) AND severity = 'P1' AND status <> 'CLOSED') AS open_p1,
  (SELECT count(*) FROM co WHERE co.market = upper(m.market) AND status = 'PROVISIONING') AS orders_provisioning,
  (SELECT count(*) FROM ct WHERE ct.market = upper(m.market) AND status = 'AVAILABLE') AS available_technicians
FROM (SELECT DISTINCT market FROM recommend_requests) m
