SELECT row_number() OVER (ORDER BY open_incidents DESC, market ASC NULLS FIRST,
                                  severity ASC NULLS FIRST) AS rank,
       market, severity, open_incidents, timezone('UTC', oldest_opened_at) AS oldest_opened_at
FROM by_market
