SELECT order_id, customer_account_id, service_type, status, market, promised_date,
       timezone('UTC', updated_at) AS updated_at
FROM co
