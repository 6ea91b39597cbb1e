-- Answers of valid mean and deviation requests per requested year (and month).
WITH r AS (
  SELECT *, trim(station_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS station, lower(trim(column_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS col,
         lower(trim(aux_column, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS aux,
         list_filter(coalesce(years, []), lambda y: y IS NOT NULL) AS ys
  FROM requests),
val AS (
  SELECT r.*, CASE
    WHEN station IS NULL OR station = '' THEN 'no_station'
    WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station) THEN 'unknown_station'
    WHEN col IS NULL OR col NOT IN ('temp','dewp','slp','visib','wdsp','gust','prcp','sndp') THEN 'bad_column'
    WHEN statistic IS NULL OR statistic NOT IN ('avg','stdev','least_squares') THEN 'bad_statistic'
    WHEN grain IS NULL OR grain NOT IN ('year','month') THEN 'bad_grain'
    WHEN statistic = 'least_squares' AND (aux IS NULL OR aux NOT IN ('temp','dewp','slp','visib','wdsp','gust','prcp','sndp') OR aux = col) THEN 'bad_aux'
    WHEN len(ys) = 0 THEN 'no_years'
    WHEN len(list_filter(ys, lambda y: y BETWEEN 1995 AND 2024)) = 0 THEN 'years_out_of_range'
    ELSE 'ok' END AS status
  FROM r),
q AS (
  SELECT DISTINCT request_id, station, col, statistic, grain, unnest(ys) AS y
  FROM val WHERE status = 'ok' AND statistic IN ('avg', 'stdev')),
x AS (SELECT *, CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS prcp_n FROM readings),
j AS (
  SELECT q.request_id, q.statistic, q.grain, q.y, x.month, CASE q.col WHEN 'temp' THEN x.temp WHEN 'dewp' THEN x.dewp WHEN 'slp' THEN x.slp WHEN 'visib' THEN x.visib WHEN 'wdsp' THEN x.wdsp WHEN 'gust' THEN x.gust WHEN 'sndp' THEN x.sndp WHEN 'prcp' THEN x.prcp_n END AS v
  FROM q JOIN x ON x.id = q.station AND x.year = q.y)
SELECT request_id, y AS year, NULL::INTEGER AS month,
       CASE WHEN any_value(statistic) = 'avg' THEN avg(v) ELSE stddev_samp(v) END AS value
FROM j WHERE grain = 'year' GROUP BY request_id, y
UNION ALL
SELECT request_id, y AS year, month,
       CASE WHEN any_value(statistic) = 'avg' THEN avg(v) ELSE stddev_samp(v) END AS value
FROM j WHERE grain = 'month' GROUP BY request_id, y, month
