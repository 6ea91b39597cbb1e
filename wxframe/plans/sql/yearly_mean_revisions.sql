-- Yearly means as known on 1 February of the next year against those known now.
WITH published AS (
  SELECT y.year AS state_year, r.* FROM readings r JOIN (SELECT DISTINCT year FROM readings WHERE year IS NOT NULL) y
    ON r.ingested_at < make_timestamp(y.year + 1, 2, 1, 0, 0, 0)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY y.year, id, observed_at ORDER BY ingested_at DESC) = 1),
cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
a AS (SELECT id, year, count(*) AS n, avg(temp) AS m FROM published WHERE year = state_year AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 GROUP BY id, year),
b AS (SELECT id, year, count(*) AS n, avg(temp) AS m FROM cur WHERE year IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 GROUP BY id, year)
SELECT id, year, coalesce(a.n, 0) AS n_first, coalesce(b.n, 0) AS n_final, a.m AS first_mean, b.m AS final_mean, b.m - a.m AS revision
FROM a FULL JOIN b USING (id, year)
