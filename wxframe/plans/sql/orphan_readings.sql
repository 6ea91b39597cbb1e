-- Station codes with reports but no registry entry.
SELECT id, count(*) AS n_rows, min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM readings r
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.id)
GROUP BY id
