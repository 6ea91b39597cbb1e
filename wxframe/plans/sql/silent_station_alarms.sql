-- More than 30 days without an arrival from a station, ended or still open.
WITH a AS (SELECT id, ingested_at AS arrived, lead(ingested_at) OVER (PARTITION BY id ORDER BY ingested_at) AS following FROM readings WHERE id IS NOT NULL),
clock AS (SELECT max(ingested_at) AS now FROM readings)
SELECT id, arrived AS last_arrival, arrived + INTERVAL 30 DAY AS alarm_at, following AS resumed_at
FROM a, clock WHERE coalesce(following, now) > arrived + INTERVAL 30 DAY
