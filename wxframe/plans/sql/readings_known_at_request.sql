-- The newest report that had arrived when each request was submitted.
WITH q AS (SELECT request_id, submitted_at, regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS station FROM requests)
SELECT q.request_id, r.observed_at, r.ingested_at, r.temp, (epoch_us(q.submitted_at) - epoch_us(r.observed_at)) / 3.6e9 AS age_hours
FROM q LEFT JOIN readings r ON r.id = q.station AND r.id <> '' AND r.ingested_at <= q.submitted_at
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY r.observed_at DESC NULLS LAST, r.ingested_at DESC NULLS LAST, r.temp IS NULL, isnan(r.temp), r.temp) = 1
