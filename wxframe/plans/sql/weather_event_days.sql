-- Days per station and year with each weather event flagged.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
d AS (
  SELECT id, year, try(make_date(year, month, day)) AS date,
         CASE WHEN regexp_matches(frshtt, '^[01]{6}$') THEN frshtt END AS f FROM cur),
pd AS (
  SELECT id, year, date,
         max(CASE WHEN substr(f, 1, 1) = '1' THEN 1 ELSE 0 END) AS fog,
         max(CASE WHEN substr(f, 2, 1) = '1' THEN 1 ELSE 0 END) AS rain,
         max(CASE WHEN substr(f, 3, 1) = '1' THEN 1 ELSE 0 END) AS snow,
         max(CASE WHEN substr(f, 4, 1) = '1' THEN 1 ELSE 0 END) AS hail,
         max(CASE WHEN substr(f, 5, 1) = '1' THEN 1 ELSE 0 END) AS thunder,
         max(CASE WHEN substr(f, 6, 1) = '1' THEN 1 ELSE 0 END) AS tornado
  FROM d WHERE date IS NOT NULL GROUP BY id, year, date)
SELECT id, year, CAST(count(*) AS INTEGER) AS n_days,
       CAST(sum(fog) AS INTEGER) AS fog_days,
       CAST(sum(rain) AS INTEGER) AS rain_days,
       CAST(sum(snow) AS INTEGER) AS snow_days,
       CAST(sum(hail) AS INTEGER) AS hail_days,
       CAST(sum(thunder) AS INTEGER) AS thunder_days,
       CAST(sum(tornado) AS INTEGER) AS tornado_days
FROM pd GROUP BY id, year
