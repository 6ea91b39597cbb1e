-- Least-squares lines answering valid least_squares requests.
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
  SELECT DISTINCT request_id, station, col, aux, grain, unnest(ys) AS y
  FROM val WHERE status = 'ok' AND statistic = 'least_squares'),
j AS (
  SELECT q.request_id, q.grain, q.y, x.month, CASE q.col WHEN 'temp' THEN CASE WHEN x.temp IS NOT NULL AND NOT isnan(x.temp) AND x.temp <> 9999.9 THEN x.temp END WHEN 'dewp' THEN CASE WHEN x.dewp IS NOT NULL AND NOT isnan(x.dewp) AND x.dewp <> 9999.9 THEN x.dewp END WHEN 'slp' THEN CASE WHEN x.slp IS NOT NULL AND NOT isnan(x.slp) AND x.slp <> 9999.9 THEN x.slp END WHEN 'visib' THEN CASE WHEN x.visib IS NOT NULL AND NOT isnan(x.visib) AND x.visib <> 999.9 THEN x.visib END WHEN 'wdsp' THEN CASE WHEN x.wdsp IS NOT NULL AND NOT isnan(x.wdsp) AND x.wdsp <> 999.9 THEN x.wdsp END WHEN 'gust' THEN CASE WHEN x.gust IS NOT NULL AND NOT isnan(x.gust) AND x.gust <> 999.9 THEN x.gust END WHEN 'sndp' THEN CASE WHEN x.sndp IS NOT NULL AND NOT isnan(x.sndp) AND x.sndp <> 999.9 THEN x.sndp END WHEN 'prcp' THEN CASE WHEN regexp_matches(trim(x.prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(x.prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(x.prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END END AS yv, CASE q.aux WHEN 'temp' THEN CASE WHEN x.temp IS NOT NULL AND NOT isnan(x.temp) AND x.temp <> 9999.9 THEN x.temp END WHEN 'dewp' THEN CASE WHEN x.dewp IS NOT NULL AND NOT isnan(x.dewp) AND x.dewp <> 9999.9 THEN x.dewp END WHEN 'slp' THEN CASE WHEN x.slp IS NOT NULL AND NOT isnan(x.slp) AND x.slp <> 9999.9 THEN x.slp END WHEN 'visib' THEN CASE WHEN x.visib IS NOT NULL AND NOT isnan(x.visib) AND x.visib <> 999.9 THEN x.visib END WHEN 'wdsp' THEN CASE WHEN x.wdsp IS NOT NULL AND NOT isnan(x.wdsp) AND x.wdsp <> 999.9 THEN x.wdsp END WHEN 'gust' THEN CASE WHEN x.gust IS NOT NULL AND NOT isnan(x.gust) AND x.gust <> 999.9 THEN x.gust END WHEN 'sndp' THEN CASE WHEN x.sndp IS NOT NULL AND NOT isnan(x.sndp) AND x.sndp <> 999.9 THEN x.sndp END WHEN 'prcp' THEN CASE WHEN regexp_matches(trim(x.prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(x.prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(x.prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END END AS xv
  FROM q JOIN readings x ON x.id = q.station AND x.year = q.y),
p AS (SELECT * FROM j WHERE yv IS NOT NULL AND xv IS NOT NULL)
SELECT request_id, y AS year, NULL::INTEGER AS month, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(xv) > 0 THEN regr_slope(yv, xv) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(xv) > 0 THEN regr_intercept(yv, xv) END AS intercept
FROM p WHERE grain = 'year' GROUP BY request_id, y
UNION ALL
SELECT request_id, y, month, count(*),
       CASE WHEN count(*) >= 2 AND var_pop(xv) > 0 THEN regr_slope(yv, xv) END,
       CASE WHEN count(*) >= 2 AND var_pop(xv) > 0 THEN regr_intercept(yv, xv) END
FROM p WHERE grain = 'month' GROUP BY request_id, y, month
