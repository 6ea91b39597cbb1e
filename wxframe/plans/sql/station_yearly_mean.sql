-- Mean of temp per (year, station code as stored); NULL keys are groups.
SELECT year, id AS inventoryId, avg(temp) AS avg
FROM readings
GROUP BY year, id
