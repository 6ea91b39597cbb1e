-- Yearly means with NULL month followed by monthly means, in one table.
SELECT year, NULL::INTEGER AS month, id AS inventoryId, avg(temp) AS avg
FROM readings GROUP BY year, id
UNION ALL
SELECT year, month, id AS inventoryId, avg(temp) AS avg
FROM readings GROUP BY year, month, id
