-- One row per station and local day of the current reports.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
d AS (SELECT *, try(make_date(year, month, day)) AS date FROM cur)
SELECT id, date, count(*) AS n_reports,
       avg(CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END) AS temp_mean, min(CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END) AS temp_min, max(CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 THEN temp END) AS temp_max,
       avg(CASE WHEN dewp IS NOT NULL AND NOT isnan(dewp) AND dewp <> 9999.9 THEN dewp END) AS dewp_mean, max(CASE WHEN wdsp IS NOT NULL AND NOT isnan(wdsp) AND wdsp <> 999.9 THEN wdsp END) AS wdsp_max,
       sum(CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END) AS prcp_total
FROM d WHERE date IS NOT NULL
GROUP BY id, date
