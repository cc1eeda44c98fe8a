SELECT incident_id, period_no, status, timezone('UTC', updated_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
       date_sub('second', timezone('UTC', updated_at),
                timezone('UTC', coalesce(ended_at, TIMESTAMPTZ '2026-06-05 12:00:00+00'))) AS seconds
FROM (
  SELECT *, row_number() OVER w AS period_no, lead(updated_at) OVER w AS ended_at
  FROM (
    SELECT *, lag(status) OVER v AS previous, row_number() OVER v AS n
    FROM (SELECT DISTINCT incident_id, _seq, updated_at, upper(status) AS status FROM inc_v)
    WINDOW v AS (PARTITION BY incident_id ORDER BY updated_at, _seq)
  )
  WHERE n = 1 OR status IS DISTINCT FROM previous
  WINDOW w AS (PARTITION BY incident_id ORDER BY updated_at, _seq)
)
