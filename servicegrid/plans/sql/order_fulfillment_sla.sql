SELECT market, service_type, status, order_count, on_track_count FROM sla
