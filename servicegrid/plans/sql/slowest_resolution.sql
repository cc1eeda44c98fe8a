SELECT row_number() OVER (ORDER BY avg_hours DESC, avg_hours_to_resolve DESC,
                                  market ASC NULLS FIRST, service_type ASC NULLS FIRST) AS rank,
       market, avg_hours, incident_count
FROM (SELECT *, round(avg_hours_to_resolve, 1) AS avg_hours FROM mttr)
QUALIFY rank <= 12
