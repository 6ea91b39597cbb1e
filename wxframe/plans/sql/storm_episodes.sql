-- Thunder reports of a station less than three hours apart are one episode.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
t AS (SELECT id, observed_at, CASE WHEN NOT isnan(gust) AND gust <> 999.9 THEN gust END AS gust FROM cur WHERE regexp_full_match(frshtt, '[01]{4}1[01]')),
b AS (SELECT *, CASE WHEN observed_at < lag(observed_at) OVER w + INTERVAL 3 HOUR THEN 0 ELSE 1 END AS first FROM t WINDOW w AS (PARTITION BY id ORDER BY observed_at)),
e AS (SELECT *, sum(first) OVER (PARTITION BY id ORDER BY observed_at) AS episode FROM b)
SELECT id, min(observed_at) AS start_at, max(observed_at) AS end_at, count(*) AS n_reports, max(gust) AS max_gust FROM e GROUP BY id, episode
