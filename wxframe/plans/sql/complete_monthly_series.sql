-- Monthly means per station with missing months filled by the normal.
WITH cur AS (
  SELECT * FROM readings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1),
mm AS (
  SELECT id, year, month, avg(temp) AS m FROM cur
  WHERE temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 AND year IS NOT NULL AND month IS NOT NULL GROUP BY id, year, month),
inside AS (SELECT *, year * 12 + month - 1 AS k FROM mm WHERE month BETWEEN 1 AND 12),
span AS (SELECT id, unnest(range(min(k), max(k) + 1)) AS k FROM inside GROUP BY id),
normal AS (SELECT id, month, avg(m) AS normal FROM inside GROUP BY id, month)
SELECT span.id, (span.k // 12)::INT AS year, (span.k % 12 + 1)::INT AS month,
       coalesce(m, normal) AS temp, m IS NULL AS filled
FROM span LEFT JOIN inside USING (id, k) LEFT JOIN normal ON normal.id = span.id AND normal.month = span.k % 12 + 1
