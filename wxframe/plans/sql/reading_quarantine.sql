-- Every delivered row with the first validation rule it breaks.
SELECT id, observed_at, report_type, source_file, ingested_at,
  CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN NOT regexp_matches(id, '^[0-9]{11}$') THEN 'bad_id'
    WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.id) THEN 'unknown_station'
    WHEN try(make_date(year, month, day)) IS NULL THEN 'bad_date'
    WHEN abs(datediff('day', CAST(timezone('UTC', observed_at) AS DATE), try(make_date(year, month, day)))) > 1
      THEN 'date_mismatch'
  END AS reject_reason
FROM readings r
