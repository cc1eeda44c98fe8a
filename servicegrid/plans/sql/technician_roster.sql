SELECT row_number() OVER (ORDER BY status ASC NULLS FIRST, skill_level DESC NULLS LAST,
                                  technician_id) AS rank,
       technician_id, technician_name, market, status, skill_level
FROM ct WHERE market = 'LAKESIDE'
