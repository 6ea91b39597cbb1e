-- Daily means with estimates from the five nearest stations that have one.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
v AS (SELECT id, year, month, try(make_date(year, month, day)) AS date, temp AS t FROM cur WHERE NOT isnan(temp) AND temp <> 9999.9),
us AS (SELECT station_id AS id, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
normal AS (SELECT id, month, avg(m) AS normal FROM (SELECT id, year, month, avg(t) AS m FROM v WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY id, year, month) GROUP BY id, month),
d AS (SELECT id, date, avg(t) AS t FROM v JOIN us USING (id) WHERE date IS NOT NULL GROUP BY id, date),
every AS (SELECT id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d GROUP BY id),
dep AS (SELECT d.id, d.date, d.t - normal AS dep FROM d JOIN normal n ON n.id = d.id AND n.month = month(d.date)),
km AS (
  SELECT a.id, b.id AS other, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS km
  FROM us a JOIN us b ON a.id <> b.id),
near AS (
  SELECT e.id, e.date, dep, 1 / pow(1 + km, 2) AS w FROM every e JOIN km ON km.id = e.id JOIN dep ON dep.id = km.other AND dep.date = e.date
  QUALIFY row_number() OVER (PARTITION BY e.id, e.date ORDER BY km, other) <= 5),
means AS (SELECT id, date, count(*) AS n, sum(w * dep) / sum(w) AS dep FROM near GROUP BY id, date)
SELECT e.id, e.date, d.t AS observed_temp, CAST(coalesce(m.n, 0) AS INTEGER) AS n_neighbours, n.normal + m.dep AS estimated_temp
FROM every e LEFT JOIN d ON d.id = e.id AND d.date = e.date LEFT JOIN means m ON m.id = e.id AND m.date = e.date LEFT JOIN normal n ON n.id = e.id AND n.month = month(e.date)
