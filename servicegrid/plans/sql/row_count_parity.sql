SELECT s AS source_rows, t AS target_rows,
       CASE WHEN s = 0 THEN NULL ELSE 100.0 * abs(s - t) / s END AS diff_pct,
       coalesce(CASE WHEN s = 0 THEN NULL ELSE 100.0 * abs(s - t) / s END <= 0.1, false) AS within
FROM (SELECT (SELECT count(*) FROM ci) AS s, (SELECT count(*) FROM ops_replica) AS t)
