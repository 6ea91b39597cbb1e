-- Exact percentiles of the hours between observation and arrival.
WITH lag AS (
  SELECT id, year, month, (epoch_us(ingested_at) - epoch_us(observed_at)) / 3.6e9 AS hours
  FROM readings WHERE id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL)
SELECT id, year, month, count(*) AS n_rows, quantile_cont(hours, 0.5) AS median_lag_hours, quantile_cont(hours, 0.95) AS p95_lag_hours
FROM lag GROUP BY id, year, month
