-- Claimed against delivered report counts per station and month.
WITH u AS (
SELECT usaf || wban AS station_id, year, 1 AS month, jan AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 2 AS month, feb AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 3 AS month, mar AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 4 AS month, apr AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 5 AS month, may AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 6 AS month, jun AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 7 AS month, jul AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 8 AS month, aug AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 9 AS month, sep AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 10 AS month, oct AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 11 AS month, nov AS n_claimed FROM station_inventory
UNION ALL
SELECT usaf || wban AS station_id, year, 12 AS month, dec AS n_claimed FROM station_inventory),
cl AS (
  SELECT station_id, year, month, max(CASE WHEN n_claimed >= 0 THEN n_claimed END) AS n_claimed
  FROM u GROUP BY station_id, year, month),
ac AS (
  SELECT id AS station_id, year, month, count(DISTINCT observed_at) AS n_actual FROM readings
  WHERE id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY id, year, month)
SELECT station_id, year, month, CAST(cl.n_claimed AS INTEGER) AS n_claimed,
       coalesce(ac.n_actual, 0) AS n_actual, coalesce(ac.n_actual, 0) - cl.n_claimed AS diff
FROM cl FULL OUTER JOIN ac USING (station_id, year, month)
