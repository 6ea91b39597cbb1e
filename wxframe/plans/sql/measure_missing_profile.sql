-- Share of missing values of every measure per station and year.
SELECT id, year, count(*) AS n_rows,
       avg(CASE WHEN temp IS NULL OR isnan(temp) OR temp = 9999.9 THEN 1.0 ELSE 0.0 END) AS temp_missing,
       avg(CASE WHEN dewp IS NULL OR isnan(dewp) OR dewp = 9999.9 THEN 1.0 ELSE 0.0 END) AS dewp_missing,
       avg(CASE WHEN slp IS NULL OR isnan(slp) OR slp = 9999.9 THEN 1.0 ELSE 0.0 END) AS slp_missing,
       avg(CASE WHEN visib IS NULL OR isnan(visib) OR visib = 999.9 THEN 1.0 ELSE 0.0 END) AS visib_missing,
       avg(CASE WHEN wdsp IS NULL OR isnan(wdsp) OR wdsp = 999.9 THEN 1.0 ELSE 0.0 END) AS wdsp_missing,
       avg(CASE WHEN gust IS NULL OR isnan(gust) OR gust = 999.9 THEN 1.0 ELSE 0.0 END) AS gust_missing,
       avg(CASE WHEN sndp IS NULL OR isnan(sndp) OR sndp = 999.9 THEN 1.0 ELSE 0.0 END) AS sndp_missing,
       avg(CASE WHEN (CASE WHEN regexp_matches(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]+\.[0-9]{2}[A-I]?$') AND TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) <> 99.99 THEN TRY_CAST(regexp_extract(trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) END) IS NULL THEN 1.0 ELSE 0.0 END) AS prcp_missing
FROM readings WHERE id IS NOT NULL AND year IS NOT NULL
GROUP BY id, year
