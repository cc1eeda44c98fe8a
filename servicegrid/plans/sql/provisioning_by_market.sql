SELECT market, count(*) AS order_count FROM co WHERE status = 'PROVISIONING' GROUP BY market
