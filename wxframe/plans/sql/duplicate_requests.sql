-- Resubmissions within five minutes and the original they repeat.
WITH w AS (
  SELECT request_id,
         epoch_us(submitted_at) - lag(epoch_us(submitted_at)) OVER p AS gap,
         submitted_at
  FROM requests
  WINDOW p AS (PARTITION BY station_id, column_name, statistic, grain, aux_column, years
               ORDER BY submitted_at, request_id)),
f AS (SELECT r.*, coalesce(w.gap <= 300000000, false) AS resub FROM requests r JOIN w USING (request_id)),
o AS (
  SELECT request_id, resub,
         last_value(CASE WHEN NOT resub THEN request_id END IGNORE NULLS) OVER (
           PARTITION BY station_id, column_name, statistic, grain, aux_column, years
           ORDER BY submitted_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS original_id
  FROM f)
SELECT request_id, original_id FROM o WHERE resub
