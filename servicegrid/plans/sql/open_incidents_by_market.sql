SELECT market, severity, open_incidents, timezone('UTC', oldest_opened_at) AS oldest_opened_at FROM by_market
