-- Latest ingested version per (station, observation time).
SELECT * FROM readings WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1
