SELECT row_number() OVER (ORDER BY opened_at DESC NULLS LAST, incident_id) AS rank,
       incident_id, title, severity, market, status, timezone('UTC', opened_at) AS opened_at, timezone('UTC', updated_at) AS updated_at
FROM eff WHERE incident_id LIKE 'INC-L%' OR incident_id LIKE 'INC-S%'
QUALIFY rank <= 15
