-- Mean of temp per (year, month, station code as stored).
SELECT year, month, id AS inventoryId, avg(temp) AS avg
FROM readings
GROUP BY year, month, id
