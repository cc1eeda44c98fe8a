SELECT market, service_type, count(*) AS orders, count(delivered_on) AS delivered,
       count(*) FILTER (WHERE delivered_on <= promised) AS on_time,
       count(*) FILTER (WHERE delivered_on > promised) AS late,
       count(*) FILTER (WHERE delivered_on IS NULL AND status IS DISTINCT FROM 'CANCELLED' AND promised < DATE '2026-06-05') AS overdue,
       count(*) FILTER (WHERE last_promised > promised) AS postponed,
       avg(delivered_on - promised) FILTER (WHERE delivered_on > promised) AS mean_days_late
FROM co
JOIN (
  SELECT order_id,
         CAST(timezone('UTC', min(updated_at) FILTER (WHERE upper(status) = 'ACTIVE')) AS DATE) AS delivered_on,
         first(CAST(promised_date AS DATE) ORDER BY updated_at, _seq) FILTER (WHERE promised_date IS NOT NULL) AS promised,
         max(CAST(promised_date AS DATE)) AS last_promised
  FROM ord_v GROUP BY order_id
) USING (order_id)
GROUP BY market, service_type
