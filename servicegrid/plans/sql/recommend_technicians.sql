SELECT request_id, rank, technician_id, technician_name, market, skill_level, status FROM (
  SELECT r.request_id,
         row_number() OVER (PARTITION BY r.request_id ORDER BY t.skill_level DESC NULLS LAST, t.technician_id) AS rank,
         t.technician_id, t.technician_name, t.market, t.skill_level, t.status
  FROM recommend_requests r JOIN ct t ON t.market = upper(r.market) AND t.status = 'AVAILABLE'
  WHERE nullif(r.min_skill_level, '') IS NULL OR t.skill_level >= upper(r.min_skill_level)
) WHERE rank <= 5
