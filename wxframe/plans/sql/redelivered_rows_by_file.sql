-- Repeats and corrections per delivered file.
WITH g AS (SELECT *, count(*) AS copies FROM readings GROUP BY ALL)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN report_type = 'COR' THEN copies ELSE 0 END) AS BIGINT) AS n_corrections,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM g GROUP BY source_file
