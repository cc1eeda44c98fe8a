SELECT CAST(timezone('UTC', opened_at) AS DATE) AS day, count(*) AS incidents
FROM ci WHERE opened_at >= TIMESTAMPTZ '2026-05-22 00:00:00+00' GROUP BY 1
