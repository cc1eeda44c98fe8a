SELECT account_id, account_name, market, tier, timezone('UTC', updated_at) AS updated_at FROM ca
