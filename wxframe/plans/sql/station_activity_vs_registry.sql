-- First and last report of each registered station against its period of record.
WITH a AS (
  SELECT id, count(*) AS n, CAST(timezone('UTC', min(observed_at)) AS DATE) AS f,
         CAST(timezone('UTC', max(observed_at)) AS DATE) AS l
  FROM readings WHERE id IS NOT NULL GROUP BY id)
SELECT s.station_id, coalesce(a.n, 0) AS n_reports, a.f AS first_report, a.l AS last_report,
       coalesce(a.f < s.begin_date, false) AS before_begin,
       coalesce(s.end_date IS NOT NULL AND a.l > s.end_date, false) AS after_end
FROM stations s LEFT JOIN a ON a.id = s.station_id
