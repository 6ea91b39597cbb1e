-- Every distinct correction with the report it replaces.
WITH c AS (SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM readings WHERE report_type = 'COR')),
p AS (
  SELECT c.n, c.id, c.observed_at, c.ingested_at AS corrected_at, r.ingested_at AS replaced_at, r.temp AS old_temp, c.temp AS new_temp
  FROM c LEFT JOIN readings r ON r.id = c.id AND r.observed_at = c.observed_at AND r.ingested_at < c.ingested_at
  QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY r.ingested_at DESC NULLS LAST, r.temp IS NULL, isnan(r.temp), r.temp) = 1)
SELECT id, observed_at, corrected_at, replaced_at, old_temp, new_temp,
       CASE WHEN NOT isnan(old_temp) AND old_temp <> 9999.9 AND NOT isnan(new_temp) AND new_temp <> 9999.9 THEN new_temp - old_temp END AS temp_change
FROM p
