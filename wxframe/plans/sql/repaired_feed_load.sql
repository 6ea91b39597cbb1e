-- Reports with the registered station code, repaired where outer spaces or leading zeros went wrong.
WITH code AS (
  SELECT *, trim(id, ' ') AS bare FROM readings),
close AS (
  SELECT *, CASE WHEN bare = '' THEN NULL WHEN length(bare) < 11 THEN lpad(bare, 11, '0') ELSE bare END AS near FROM code)
SELECT id, coalesce(a.station_id, b.station_id) AS station_id,
       CASE WHEN a.station_id IS NOT NULL THEN 'as_is' WHEN b.station_id IS NOT NULL THEN 'repaired' ELSE 'unmatched' END AS outcome,
       observed_at, report_type, source_file, ingested_at
FROM close LEFT JOIN stations a ON a.station_id = id LEFT JOIN stations b ON b.station_id = near
