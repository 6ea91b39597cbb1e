-- Daily rain reached once in 10 and 50 years: Gumbel distribution of the yearly maxima.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
p AS (SELECT id, try(make_date(year, month, day)) AS date, trim(prcp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p FROM cur),
a AS (SELECT id, date, TRY_CAST(regexp_extract(p, '^([0-9]+\.[0-9]{2})', 1) AS DOUBLE) AS a FROM p
      WHERE date IS NOT NULL AND regexp_matches(p, '^[0-9]+\.[0-9]{2}[A-I]?$')),
d AS (SELECT id, date, sum(a) AS total FROM a WHERE a <> 99.99 GROUP BY id, date),
y AS (SELECT id, year(date) AS y, max(total) AS most FROM d GROUP BY ALL),
f AS (SELECT id, CAST(count(*) AS INTEGER) AS n_years, avg(most) AS m, stddev_samp(most) AS s FROM y GROUP BY id)
SELECT id, n_years, m AS mean_max,
       m - s * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1.0 / 10))) AS level_10,
       m - s * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1.0 / 50))) AS level_50
FROM f WHERE n_years >= 10
