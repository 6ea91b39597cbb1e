-- Rows and late rows per UTC arrival day.
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 172800000000) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3.6e9 AS max_lag_hours
FROM readings GROUP BY 1
