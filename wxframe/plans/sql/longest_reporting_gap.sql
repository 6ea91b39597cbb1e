-- Longest silence per station, earliest on ties.
WITH t AS (SELECT DISTINCT id, observed_at FROM readings WHERE id IS NOT NULL),
g AS (
  SELECT id, lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS gap_start,
         observed_at AS gap_end FROM t),
n AS (SELECT id, count(*) AS n_times FROM t GROUP BY id),
b AS (
  SELECT id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / 86400.0 AS gap_days
  FROM g WHERE gap_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_start) = 1)
SELECT b.id, b.gap_start, b.gap_end, b.gap_days, n.n_times FROM b JOIN n USING (id)
