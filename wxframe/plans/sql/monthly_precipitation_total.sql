-- Precipitation totals and wet days per station and month.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
c AS (SELECT id, year, month, day, CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END AS a FROM cur WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT id, year, month, count(*) AS n_reports, count(a) AS n_readable, sum(a) AS prcp_total,
       CAST(count(DISTINCT day) FILTER (WHERE a > 0) AS INTEGER) AS wet_days
FROM c GROUP BY id, year, month
