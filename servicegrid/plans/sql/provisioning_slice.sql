SELECT market, service_type, order_count FROM sla WHERE status = 'PROVISIONING'
