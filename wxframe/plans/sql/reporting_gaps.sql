-- Silences longer than 30 days between consecutive report times.
WITH t AS (SELECT DISTINCT id, observed_at FROM readings WHERE id IS NOT NULL),
g AS (
  SELECT id, lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS gap_start,
         observed_at AS gap_end FROM t)
SELECT id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / 86400.0 AS gap_days
FROM g
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 2592000000000
